"""Find personal data: four kinds by pattern, others by a conditional random field.

Emails, IP addresses, card numbers and international phone numbers have exact
patterns and checks. Local phone numbers, identity numbers, bank accounts and
access keys look different everywhere; a model of word shapes, trained from the
labelled sentences below, finds them. All of these hold digits, so the model reads the
stretches of words around digits; words further away lie outside by definition.
"""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.crf import Crf, train

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("local_phone", "identity_number", "bank_account", "access_key")
#: Words on either side of one with a digit that the model reads, the longest stretch it reads at once,
#: and how many words two neighbouring stretches share.
CONTEXT_WORDS, LONGEST_STRETCH, SHARED_WORDS = 2, 200, 20

#: Made-up sentences to learn from; ``[kind|words]`` marks personal data.
LABELLED_SENTENCES = """
call me on [local_phone|555-0142] after six
reach the office at [local_phone|(020) 7946 0958] today
my number is [local_phone|555-7713] and hers is [local_phone|555-0199], ask there
phone [local_phone|(555) 010-4477] or write
tel. [local_phone|030-901820] during the day
dial [local_phone|(089) 555-0133] for help
her social security number is [identity_number|078-05-1120] as filed
the form lists [identity_number|219-09-9999] under his name
passport [identity_number|X12345678] was lost
identity card [identity_number|L01X00T47] expires soon
tax id [identity_number|987-65-4329], see below
token = [access_key|"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"] in the file
they left token = [access_key|"b5bb9d8014a0f9b1d61e21e796d78dccdf1352f2"] there
password key [access_key|a94a8fe5ccb19ba61c4c0873d391e987982fbbd3] leaked
TOKEN = [access_key|"2C26B46B68FFC68FF99B453C1D30413413422D70"]!! AND MORE
secret: [access_key|sk4f8Gh2Lq9ZxT7wB3nV6mR1cY5pD0jK8s] do not share
api_key=[access_key|"fcde2b2edba56bf408601fb721fe9b5c338d10ee"] was set
in 1998 there were 23 people
licensed under the Apache License, Version 2.0.
the GNU General Public License, version 3.
licensed under CC BY-NC 4.0.
see pages 12-14 and 203-210 for more
it costs 1,299.00 or 15% less
on 2024-05-01 at 10:30 we left
on 12-05-2021 and 3.4.2019 it rained
chapter 3.2 of 17 parts
room 101 on floor 3, door 12b
the 3rd and 21st of May
from 97.51.17.173 a request came
card 9807915762804490 and 4111111111111111 were used
write to une.92@mail6.example.com or die.55@mail4.example.com soon
number 2669109448945250 is an order
order 123456 of 5000 units
abroad +1 (017) 555-7713 answers
or +1 (974) 555-3436 that is
a score of 3-2 in 90 minutes
model X200 with 16GB and H2O
table 4 | 17 | 23 | 1999 | total
about 10000 rows and 250000 words
the years 1939-1945 and 2001-2010
"""

#: Common forms of each kind: # is a digit, ^ a capital letter, ~ a small letter or digit, & a hexadecimal digit.
FORMS = {
    "local_phone": ["555-####", "###-####", "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "0#### ######",
                    "0### ######", "0## ######", "0##-######", "0##/######", "(0##) #### ####", "0## #### ####", "0# ## ## ## ##", "0##########"],
    "identity_number": ["###-##-####", "### ## ####", "#########", "^########", "^^#######", "^##^##^##", "^^ ## ## ## ^", "^^######^",
                        "########^", "######-####"],
    "bank_account": ["DE## #### #### #### #### ##", "GB## ^^^^ #### #### #### ##", "FR## #### #### #### #### #### ###", "NL##^^^^##########",
                     "DE####################", "ES######################"],
    "access_key": ["&{40}", '"&{40}"', "&{32}", "&{64}", "AKIA^{6}#^{4}#^{4}", "AKIA^{9}#^{6}", "AKIA#^{8}#^{6}", "sk-~{32}", "ghp_~{36}", '"~{30}"', "xoxb-#{12}-~{24}"],
    "outside": ["####", "######", "#########", "###-####", "###-##", "##-##", "### ####", "20##-0#-1#", "0#.1#.20##", "1#:0#", "#,###.##", "#.#.#", "##%",
                "^##", "^^-####", "#### ####", "0##", "## ## ##", "##.###", "###.###.###", "### ###", "# ### ###", "### 000 to ### 000", "## ### and ## ###",
                "## ## ## ## ## ## ## ## ##", "# # # # # # # #", "### ### ### ### ### ###", "#### #### #### #### #### ####", "### ## #### # ## ### ##"],
}
SETTINGS = {
    "local_phone": ["call {} after six", "my phone number is {} now", "tel. {} during the day", "ring me on {}", "Mobile: {}", "fax {} or write",
                    "reach us at {} today", "text {}, please", "contact {} for help", "Phone {}", "telephone {} and ask", "cell {}", "dial {} at night", "ring {} tonight"],
    "identity_number": ["her social security number is {} as filed", "SSN {}", "passport {} was lost", "identity card {} expires soon",
                        "national insurance number {} on the form", "tax id {}, see below", "ssn: {} and name", "passport no. {}"],
    "bank_account": ["IBAN {}", "pay into account {} please", "iban: {} by Friday", "transfer it to {} today"],
    "access_key": ["token = {} in the file", "key {} leaked", "secret: {} do not share", "api_key = {}", "export KEY {} first", "password {} was set"],
    "outside": ["order {} was sent", "invoice {} of May", "part {} fits well", "see pages {} for more", "about {} people came", "on {} we met", "version {} of it",
                "they sold {} units", "item {}", "ticket {} is closed", "Order no. {}", "the score was {} then", "row {} | total", "room {} upstairs"],
}
SETTINGS_PER_FORM = 6
#: A local phone number has this many digits; rows of a table have more.
PHONE_DIGITS = range(6, 13)


def sentences_of_forms() -> list[str]:
    """Each form with made-up digits and letters in several settings, marked like the sentences above."""
    rng = random.Random(5)
    signs = {"#": "0123456789", "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "~": "abcdefghijklmnopqrstuvwxyz0123456789", "&": "0123456789abcdef"}
    fill = lambda m: "".join(rng.choices(signs[m[1]], k=int(m[2] or 1)))
    made = []
    for kind, forms in FORMS.items():
        for form in forms:
            for setting in rng.sample(SETTINGS[kind], min(SETTINGS_PER_FORM, len(SETTINGS[kind]))):
                value = re.sub(r"([#^~&])(?:\{(\d+)\})?", fill, form)
                made.append(setting.format(value if kind == "outside" else f"[{kind}|{value}]"))
    return made

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its start, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\s|]+")
_DIGIT, _NUMBER = re.compile(r"[0-9]"), re.compile(r"[0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _is_card(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()]
    return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and then start."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() <= 37 and _is_card(m[0])]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def labelled_words(sentence: str) -> tuple[list[str], list[str]]:
    """Words and tags of a sentence that marks personal data as ``[kind|words]``."""
    words, tags, glued = [], [], ""
    for kind, inside, plain in re.findall(r"\[(\w+)\|([^]]*)\]|([^\[]+)", sentence):
        own = _WORD.findall(inside or plain)
        if own and words and not (plain or inside)[0].isspace() and not glued.endswith((" ", "|")):
            words[-1] += own.pop(0)  # no white space between the two
            if inside:
                tags[-1] = kind
        words += own
        tags += [kind or "outside"] * len(own)
        glued = inside or plain
    return words, tags


def train_on_sentences(table: str = LABELLED_SENTENCES) -> Crf:
    return train([labelled_words(line) for line in [*table.strip().splitlines(), *sentences_of_forms()]], "outside")


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of words near a digit, as runs without gaps."""
    words = [m.span() for m in _WORD.finditer(text)]
    run: list[int] = []
    for i in sorted({bisect(words, (m.end(), 0)) - 1 for m in _NUMBER.finditer(text)}):
        first = max(0, i - CONTEXT_WORDS)
        if run and first > run[-1] + 1:
            yield [words[k] for k in run]
            run = []
        run += range(max(first, run[-1] + 1) if run else first, min(len(words), i + CONTEXT_WORDS + 1))
    if run:
        yield [words[k] for k in run]


def added_spans(model: Crf, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """What the model finds in each text, without edge punctuation.

    A long run of words is read in stretches that overlap; a word in two of
    them has the tag of the one where it lies further from the edge.
    """
    runs = [(k, run) for k, text in enumerate(texts) for run in _runs(text)]
    stretches = [(r, at) for r, (_, run) in enumerate(runs)
                 for at in range(0, max(1, len(run) - SHARED_WORDS), LONGEST_STRETCH - SHARED_WORDS)]
    tagged = model.decode([model.encode([texts[runs[r][0]][a:b] for a, b in runs[r][1][at:at + LONGEST_STRETCH]]) for r, at in stretches])
    tags_of = [np.zeros(len(run), np.int64) for _, run in runs]
    for (r, at), own in zip(stretches, tagged):
        known = SHARED_WORDS // 2 if at else 0
        tags_of[r][at + known:at + len(own)] = own[known:]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (k, run), tags in zip(runs, tags_of):
        i = 0
        while i < len(run):
            j = i
            while j < len(run) and tags[j] == tags[i]:
                j += 1
            if tags[i]:
                start, end = run[i][0], run[j - 1][1]
                inside = texts[k][start:end]
                end -= len(inside) - len(inside.rstrip(".,;:!?\"'*#$%&"))
                start += len(inside) - len(inside.lstrip(".,;:!?\"'*#$%&"))
                kind, digits = model.tags[tags[i]], len(_DIGIT.findall(texts[k], start, end))
                if digits in PHONE_DIGITS or digits and kind != "local_phone":
                    found[k].append((kind, start, end))
            i = j
    return found


def personal_data(model: Crf, text: Column | str) -> Column:
    """Array of (kind, start, end), in code points with the end exclusive, by kind and then start.

    The pattern's spans all stay; the model's are added where they touch none
    of those. Null and empty texts have none.
    """
    order = {kind: k for k, kind in enumerate((*BASE_KINDS, *ADDED_KINDS))}

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(column))]
            rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)).to_pylist()
            for first in range(0, len(rows), 500):
                own = rows[first:first + 500]
                texts = [column[i].as_py() for i in own]
                for i, text, more in zip(own, texts, added_spans(model, texts)):
                    base = base_spans(text)
                    spans[i] = sorted(base + _apart(more, base), key=lambda s: (order[s[0]], s[1]))
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans],
                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
    return find(text)


def _apart(spans, others):
    """The spans that touch none of the others, by merging both in order."""
    taken = sorted((a, b) for _, a, b in others)
    kept, k, reach = [], 0, 0
    for span in sorted(spans, key=lambda s: s[1]):
        while k < len(taken) and taken[k][0] < span[2]:
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= span[1]:
            kept.append(span)
    return kept


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", personal_data(train_on_sentences(), "text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listing(base), 256).alias("base_sha256"),
                        _listing(F.col("found")).alias("spans"))
