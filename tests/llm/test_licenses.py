import math
import re
from collections import Counter

from rookery.llm.licenses import NOTICES, RAREST, TEXT_COSINE, TEXTS, least_for, scan_licences, telling_terms


def plain_scan(files, notices, least=0.6):
    """Every line and run against every notice, every licence file against every text, and a walk up the directories."""
    cut = lambda t: [w for w in re.split(r"[\W_]+", t.lower()) if w]
    df = Counter(w for _, t in files for w in set(cut(t or "")))
    weight = lambda w: 1 + math.log(min(RAREST, (len(files) + 1) / (df[w] + 1)))
    vector = lambda t: {w: n * weight(w) for w, n in Counter(cut(t)).items()}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    short = [(licence, vector(n), len(cut(n)), least_for(len(cut(n)), least)) for licence, n in notices]
    whole = [(p.stem, vector(p.read_text()), 0, TEXT_COSINE) for p in TEXTS.iterdir()]
    telling = {w for _, b, _, c in short for w in telling_terms(b, {w: weight(w) for w in b}, c)}
    is_licence = lambda p: re.match("(?i)licen[cs]e|copying", p.rpartition("/")[2])
    own = {}
    for path, text in files:
        lines = [x for x in map(cut, re.split("[\r\n]+", text or "")) if x]
        parts = [(x, short) for x in lines]
        for at, line in enumerate(lines):
            if telling & set(line):
                run = [w for x in lines[at:at + 300] for w in x]
                parts += [(run[:notice[2]], [notice]) for notice in short]
        if path and is_licence(path):
            parts.append(([w for x in lines for w in x], whole))
        for part, known in parts:
            a = vector(" ".join(part))
            for licence, b, _, enough in known:
                cosine = round(sum(a[w] * b[w] for w in a if w in b) / (size(a) * size(b)), 9) if a else 0
                if cosine >= enough and path is not None:
                    own[path] = max(own.get(path, (0,)), (cosine, licence, path))
    out = []
    for path, _ in files:
        found, up = own.get(path), path
        while found is None and up:
            up = up.rpartition("/")[0]
            found = max((v for p, v in own.items() if p.rpartition("/")[0] == up and is_licence(p)), default=None)
        out.append((path, *(found[i] if found else None for i in (1, 0, 2))))
    return sorted(out, key=str)


def test_same_as_comparing_everything(spark, tables):
    notices = [tuple(r) for r in spark.sql(f"SELECT * FROM {NOTICES}").collect()]
    texts = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").limit(200).collect()]
    rows = [(f"a/{'b/' * (i % 3)}{i}.txt", t) for i, t in enumerate(texts)]
    rows += [("a/LICENSE", "x\nApache License, Version 2.0"), ("a/b/COPYING.txt", "the GNU General Public License version 3"), ("LICENSE", "no terms"),
             ("c/d", None), ("c/e", ""), (None, "Released under the MIT License."), ("top", "under the MIT license"), ("it's/\\n", "x " * 100_000),
             ("c/f", "MIT " * 50_000), ("r", "same"), ("r", "released under the mit license"), ("a//z", "plain")]
    files = spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, licence string")
    found = scan_licences(files, spark.sql(f"SELECT * FROM {NOTICES}"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_scan(rows, notices)


def test_empty_tables(spark):
    notices = spark.sql(f"SELECT * FROM {NOTICES}")
    files = spark.createDataFrame([("a", "the MIT License")], "path string, text string")
    assert scan_licences(files.limit(0), notices).count() == 0
    assert tuple(scan_licences(files, notices.limit(0)).first()) == ("a", None, None, None)


def test_a_notice_counts_the_same_among_many_files(spark):
    notice = spark.createDataFrame([("x/a.txt", "This project is released under the MIT License.")], "path string, text string")
    for n in (100, 20_000):
        others = spark.range(n).selectExpr("concat('f/', id) AS path", "if(id % 10 = 0, 'the license released under', 'plain') AS text")
        found = scan_licences(others.union(notice), spark.sql(f"SELECT * FROM {NOTICES}")).filter("path = 'x/a.txt'").collect()
        assert [r.licence for r in found] == ["MIT"], n


def test_whole_licence_files_and_headers_over_several_lines(spark):
    text = {p.stem: p.read_text() for p in TEXTS.iterdir()}
    header = text["Apache-2.0"][text["Apache-2.0"].rindex("Licensed under"):]
    lesser = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
    rows = [(f"{name}/COPYING", body, name) for name, body in text.items()] + [(f"{name}/src/a.c", "int a;", name) for name in text]
    # Without their titles and the notices at their ends.
    rows += [(f"cut/{name}/LICENSE", body[len(body) // 50:len(body) * 9 // 10], name) for name, body in text.items()]
    rows += [("b.py", "import os\n" + "".join(f"# {x}\n" for x in header.splitlines()) + "print(1)", "Apache-2.0"), ("c.py", lesser + "\nx = 1", "LGPL-2.1"),
             ("d.txt", "Released under\nthe MIT\nLicense.", "MIT"), ("e.txt", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n", "GPL-2.0")]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    found = {r.path: r.licence for r in scan_licences(files, spark.sql(f"SELECT * FROM {NOTICES}")).collect()}
    assert found == {path: licence for path, _, licence in rows}
