"""Find the licence of every file: from its own text, else from the nearest directory above that has one.

Texts are compared by the cosine of sparse TF-IDF vectors: lines, and runs of
neighbouring lines as long as a notice, with notices and headers; licence files
as a whole with the texts of licences. A line or run can only reach the
threshold if it holds one of a notice's rare terms: without them, the notice's
other terms are too short a vector (Cauchy-Schwarz). That picks the few lines
worth comparing, and the places where runs begin. Licence files speak for their directory; directories hand licences down by joins on
their paths. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.materialize import materialize

LEAST_COSINE = 0.6
#: Different licences share much of their wording, so longer texts have to come closer: headers from so many terms on, and whole licences.
HEADER_TERMS, HEADER_COSINE = 30, 0.8
TEXT_COSINE = 0.9
#: Terms in fewer than one of so many files all weigh the same, or else a rare word would drown a notice once there are many files.
RAREST = 50

#: Short notices, titles and whole headers as their publishers word them.
NOTICES = """VALUES
    ('MIT', 'Released under the MIT License.'),
    ('MIT', 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files'),
    ('Apache-2.0', 'Licensed under the Apache License, Version 2.0.'),
    ('GPL-3.0', 'This work is licensed under the GNU General Public License, version 3.'),
    ('GPL-2.0', 'This work is licensed under the GNU General Public License, version 2.'),
    ('BSD-3-Clause', 'Redistribution and use in source and binary forms, with or without modification, are permitted'),
    ('MPL-2.0', 'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.'),
    ('CC-BY-NC-4.0', 'Licensed under CC BY-NC 4.0.'),
    ('CC-BY-4.0', 'Licensed under CC BY 4.0.'),
    ('GPL-2.0', 'GNU GENERAL PUBLIC LICENSE Version 2, June 1991'),
    ('GPL-3.0', 'GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007'),
    ('LGPL-2.1', 'GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999'),
    ('LGPL-3.0', 'GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007'),
    ('AGPL-3.0', 'GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007'),
    ('CC-BY-4.0', 'Creative Commons Attribution 4.0 International Public License'),
    ('CC-BY-NC-4.0', 'Creative Commons Attribution-NonCommercial 4.0 International Public License'),
    ('CC-BY-SA-4.0', 'Creative Commons Attribution-ShareAlike 4.0 International Public License'),
    ('GPL-2.0', 'This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.'),
    ('GPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.'),
    ('LGPL-2.1', 'This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.'),
    ('LGPL-3.0', 'This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.'),
    ('AGPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.'),
    ('MPL-2.0', 'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.'),
    ('Apache-2.0', 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ('MIT', 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'),
    ('BSD-3-Clause', 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.')
    AS notices(licence, notice)"""

#: Whole licences, each in a file named after it.
TEXTS = Path(__file__).with_name("license_texts")

_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def terms(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def rarest_weight(n_files: int) -> float:
    """The most that a term can weigh; the same for any number of files from ``RAREST`` on."""
    return 1 + math.log(min(RAREST, n_files + 1))


def frequent_terms(files: DataFrame, n_files: int) -> DataFrame:
    """Inverse document frequency of the terms that weigh less than the rarest.

    Each of them is in more than one of ``RAREST`` files, so there are fewer
    than ``RAREST`` times the distinct terms of an average file.
    """
    seen = files.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).groupBy("term").count()
    weighed = seen.select("term", (1 + F.log((n_files + 1) / (F.col("count") + 1))).alias("weight"))
    return materialize(weighed.filter(F.col("weight") < rarest_weight(n_files)))


def least_for(n_terms: int, least_cosine: float) -> float:
    """How close a text must come to a notice of ``n_terms`` terms."""
    return least_cosine if n_terms < HEADER_TERMS else max(least_cosine, HEADER_COSINE)


def telling_terms(vector: dict[str, float], weight: dict[str, float], least: float) -> list[str]:
    """Terms of a notice of which a text must hold at least one to come as close as ``least``; the most frequent are left out first."""
    needed, rest = [], least ** 2 * sum(w * w for w in vector.values())
    for term in sorted(vector, key=lambda t: (weight[t], t)):
        rest -= vector[term] ** 2
        if rest <= 0:
            needed.append(term)
    return needed


def fewest_terms(vector: dict[str, float], least: float) -> int:
    """How many of a notice's different terms a text must hold at least to come as close as ``least``."""
    rest, count = least ** 2 * sum(w * w for w in vector.values()) * (1 - 1e-9), 0
    for weight in sorted(vector.values(), reverse=True):
        if rest <= 0:
            break
        rest, count = rest - weight * weight, count + 1
    return count


def candidates(files: DataFrame, notices: list[tuple[bool, int, dict[str, float], float, list[str]]]) -> DataFrame:
    """path, terms of a passage, and the number of a notice that it shares enough terms with to be close.

    Passages are the lines with a telling term and the runs of neighbouring
    lines that begin with them, as long as the notice; for whole licences,
    given with True, they are licence files. What stands before the first
    telling term of a run could add little to it.
    """
    telling = sorted({t for is_whole, *_, own in notices if not is_whole for t in own})
    listed = lambda words: F.split(F.lit(" ".join(words)), " ")

    def pairs(passage_for, whole: bool) -> Column:
        found = []
        for k, (is_whole, n_terms, vector, least, own) in enumerate(notices):
            for passage in passage_for(n_terms) if is_whole == whole else ():
                shared = F.size(F.array_intersect(passage, listed(vector)))
                near = F.arrays_overlap(passage, listed(own)) & (shared >= fewest_terms(vector, least))
                found.append(F.when(near, F.struct(F.lit(k).alias("notice"), passage.alias("terms"))))
        return F.explode(F.array_compact(F.array(*found)))

    parts = files.filter(F.col("path").rlike(_LICENCE_FILE)).select("path", terms(F.col("text")).alias("terms"))
    parts = parts.select("path", pairs(lambda n: [F.col("terms")], True).alias("pair"))
    if telling:
        longest = max(n for is_whole, n, *_ in notices if not is_whole)
        lines = files.select("path", F.filter(F.transform(F.split("text", "[\r\n]+"), terms), lambda line: F.size(line) > 0).alias("lines"))
        run = lambda at: F.slice(F.flatten(F.slice("lines", at + 1, F.lit(longest))), 1, longest)
        begun = F.transform("lines", lambda line, at: F.when(F.arrays_overlap(line, listed(telling)), F.struct(line.alias("line"), run(at).alias("run"))))
        begun = lines.select("path", F.explode(F.array_compact(begun)).alias("begun"))
        parts = parts.union(begun.select("path", pairs(lambda n: [F.col("begun.line"), F.slice("begun.run", 1, n)], False).alias("pair")))
    return parts.select("path", "pair.notice", "pair.terms")


def own_licences(files: DataFrame, notices: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """path, licence and cosine of the closest notice or licence text, for files with a passage that comes close enough."""
    spark = files.sparkSession
    texts = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(p.stem).alias("licence"), F.lit(p.read_text(encoding="utf-8")).alias("notice"))
                                                      for p in sorted(TEXTS.glob("*.txt"))])).alias("text")).select("text.*")
    both = notices.select("licence", "notice", F.lit(False).alias("whole")).union(texts.withColumn("whole", F.lit(True)))
    rows = both.select("licence", "whole", terms(F.col("notice")).alias("terms")).collect()
    n_files = files.count()
    rarest, frequent = rarest_weight(n_files), frequent_terms(files, n_files)
    vocabulary = {t for r in rows for t in r.terms}
    # At most one row for each term of the notices.
    weight = dict.fromkeys(vocabulary, rarest) | {r.term: r.weight for r in frequent.filter(F.col("term").isin(*vocabulary)).collect()}
    vectors = [{t: n * weight[t] for t, n in Counter(row.terms).items()} for row in rows]
    least = [TEXT_COSINE if row.whole else least_for(len(row.terms), least_cosine) for row in rows]
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    table = ", ".join(f"({k}, {quoted(t)}, {w!r}D)" for k, v in enumerate(vectors) for t, w in v.items())
    entries = spark.sql(f"SELECT * FROM VALUES {table} AS e(notice, term, notice_weight)")
    table = ", ".join(f"({k}, {quoted(row.licence)}, {c!r}D, {math.sqrt(sum(x * x for x in v.values()))!r}D)"
                      for k, (row, v, c) in enumerate(zip(rows, vectors, least)))
    known = spark.sql(f"SELECT * FROM VALUES {table} AS n(notice, licence, least, size)")

    # Equal passages of a file are counted as one: that makes their vector longer, but does not turn it.
    found = candidates(files, [(row.whole, len(row.terms), v, c, telling_terms(v, weight, c)) for row, v, c in zip(rows, vectors, least)])
    key = ["path", "notice", "passage"]
    # The notices and their terms are small fixed tables.
    weighed = (found.select("path", "notice", F.md5(F.array_join("terms", " ")).alias("passage"), F.explode("terms").alias("term"))
               .groupBy(*key, "term").count()
               .join(F.broadcast(frequent), "term", "left").join(F.broadcast(entries), ["notice", "term"], "left")
               .withColumn("weight", F.col("count") * F.coalesce("weight", F.lit(rarest))))
    compared = weighed.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
                                         F.sum(F.col("weight") * F.col("notice_weight")).alias("product"))
    close = (compared.join(F.broadcast(known), "notice").withColumn("cosine", F.round(F.col("product") / F.col("length") / F.col("size"), 9))
             .filter(F.col("cosine") >= F.col("least")))
    best = close.groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("best"))
    return best.select("path", "best.licence", "best.cosine")


def _directory(path: Column | str) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per file: path, licence, cosine, and ``licence_path``, the file that states it.

    ``files`` has ``path`` and ``text``; ``notices`` has ``licence`` and
    ``notice``. A file's own notice counts first, then the licence file (named
    like LICENSE or COPYING) of the nearest directory above; of several there,
    the one with the closest notice. Files without either, and those without a
    path, have nulls. Repeated paths share the closest notice. Other columns
    are ignored.
    """
    files = files.select("path", "text")
    # Stored: read three times below, and a stored side lets Spark split a join at a crowded directory.
    own = materialize(own_licences(files, notices, least_cosine))
    stated = (own.filter(F.col("path").rlike(_LICENCE_FILE)).groupBy(_directory("path").alias("above"))
              .agg(F.max(F.struct("cosine", "licence", "path")).alias("stated")))
    directories = files.filter("path is not null").select(_directory("path").alias("directory")).distinct()
    parts = F.split("directory", "/")
    chain = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (directories.select("directory", F.explode(F.array_distinct(chain)).alias("above")).join(stated, "above")
               .groupBy("directory").agg(F.max(F.struct(F.length("above"), "stated")).alias("nearest")))
    nearest = materialize(nearest.select("directory", F.col("nearest.stated").alias("from_above")))
    own = own.select("path", F.struct("cosine", "licence", "path").alias("from_file"))
    found = (files.select("path", _directory("path").alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
             .select("path", F.coalesce("from_file", "from_above").alias("found")))
    return found.select("path", "found.licence", "found.cosine", F.col("found.path").alias("licence_path"))
