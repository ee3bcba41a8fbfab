"""Licence scans: whole texts looked up by the digest of their canonical form.

The canonical form drops what does not change a licence: case, punctuation,
white space, copyright lines, the names of holders in BSD texts, spellings that
mean the same and the words that lead to a licence's name.  A unit of text
is compared as a whole: the document, each of its paragraphs (between empty
lines) and each of its lines.  Units and known texts meet in a hash join on the
digest, so a licence is found only where a unit equals it entirely.

Defined results: a null or empty text has no licence; an empty table gives no
rows; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.license_texts import APACHE_2, GPL_2, GPL_3, MPL_2

#: Spellings that licence texts use for one word or name.
SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("merchantibility", "merchantability"),
    ("organisation", "organization"),
    ("whilst", "while"),
    ("per cent", "percent"),
    ("https ", "http "),
)

#: What may stand before the name of a licence at the start of a unit, in canonical form.
LEAD_IN = (
    r"^(?:(?:this|the|these|all) (?:\p{L}+ ){1,4}?(?:is|are) )?(?:made available|available|distributed|licensed|provided|published|released)"
    r" under (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)

#: Where BSD texts name the holder, in canonical form but for line ends.
HOLDER = (
    r"(neither\s+the\s+names?\s+of|software\s+is\s+provided\s+by|in\s+no\s+event\s+shall)\s(?s:.{1,200}?)"
    r"\s(nor\s+the\s+names\s+of|as\s+is|be\s+liable)(?=\s)"
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd_forms() -> list[tuple[str, str]]:
    """BSD texts with and without the third clause, numbers, a title and a line that reserves all rights."""
    first, last = _BSD.index("3. Neither"), _BSD.index("THIS SOFTWARE")
    forms = []
    for clauses, text in ((3, _BSD), (2, _BSD[:first] + _BSD[last:])):
        titles = ("", f"BSD {clauses}-Clause License\n\n", f"The BSD {clauses}-Clause License\n\n", "BSD License\n\n")
        for body in (text, re.sub(r"(?m)^\d\. ", "* ", text)):
            forms += [(f"BSD-{clauses}-Clause", title + rights + body) for title in titles for rights in ("", "All rights reserved.\n\n")]
    return forms


def _long_forms() -> list[tuple[str, str]]:
    """Long texts with and without the advice after their terms, and with the addresses of their editions."""
    street = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
    older = GPL_2.replace(street, "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")
    texts = [
        ("Apache-2.0", APACHE_2),
        ("Apache-2.0", APACHE_2.replace("Copyright [yyyy] [name of copyright owner]", "")),
        ("GPL-2.0-only", GPL_2),
        ("GPL-2.0-only", older),
        ("GPL-2.0-only", older.replace("GNU Lesser General", "GNU Library General")),
        ("GPL-2.0-only", GPL_2.replace(street, "")),
        ("GPL-3.0-only", GPL_3),
        ("GPL-3.0-only", GPL_3.replace("licenses/why-not-lgpl", "philosophy/why-not-lgpl")),
        ("MPL-2.0", MPL_2),
    ]
    end = "END OF TERMS AND CONDITIONS"
    terms = [(name, text.partition(end)[0]) for name, text in texts if end in text]
    return texts + terms + [(name, text + end) for name, text in terms]


#: Licence texts and the notices that stand for them, by SPDX identifier.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, Version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, Version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    *_bsd_forms(),
    *_long_forms(),
)


#: A line that reserves all rights, which stands in open licences too, and what it means where nothing else is said.
RESERVED, PROPRIETARY = r"(?im)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$", "LicenseRef-proprietary"


def canonical(text: Column) -> Column:
    """Canonical form of a text, line by line, so that lines can still be told apart."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)[^\n]*$", "")
    text = F.regexp_replace(F.regexp_replace(text, RESERVED, ""), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return _once(text, lambda t: F.when(F.contains(t, F.lit("redistribution")), F.regexp_replace(t, HOLDER, "$1 holder $2")).otherwise(t))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _units(text: Column) -> Column:
    """Digests of the whole text, its paragraphs and its lines, each as one line of words."""
    parts = _once(text, lambda t: F.concat(F.array(t), F.split(t, r"\n[ \n]*\n"), F.split(t, r"\n")))
    flat = F.transform(parts, lambda p: F.regexp_replace(F.trim(F.regexp_replace(p, r" *\n[ \n]*", " ")), LEAD_IN, "licensed under "))
    return F.transform(F.array_distinct(F.filter(flat, lambda p: p != "")), F.md5)


def known_digests(spark, known=KNOWN) -> DataFrame:
    """``digest, license`` of the known texts: one row per text of ``known``."""
    rows = spark.createDataFrame(list(known), "license string, text string")
    return rows.select(F.element_at(_units(canonical(F.col("text"))), 1).alias("digest"), "license").distinct()


def find_licenses(docs: DataFrame, known=KNOWN) -> DataFrame:
    """Licences of every document (``doc_id, text``).

    Returns ``doc_id``, ``digest`` (of the whole canonical text, null when
    nothing is left of it), ``license`` (of the whole text, else null) and
    ``licenses`` (sorted, of all units).  The known texts are the constant
    above or an argument of that kind, so they are small enough to broadcast.
    A line that reserves all rights counts only where no licence is found.
    """
    row = F.monotonically_increasing_id().alias("row")  # ids may repeat or be missing
    units = docs.select(row, "doc_id", F.col("text").rlike(RESERVED).alias("reserved"), _units(canonical(F.col("text"))).alias("units"))
    by_digest = F.broadcast(known_digests(docs.sparkSession, known))
    rows = units.select("row", "doc_id", "reserved", F.posexplode_outer("units").alias("pos", "digest"))
    whole = F.coalesce("pos", F.lit(0)) == 0
    found = rows.join(by_digest, "digest", "left").where(F.col("license").isNotNull() | whole)
    found = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("reserved").alias("reserved"),
        F.max(F.when(whole, F.col("digest"))).alias("digest"),
        F.max(F.when(whole, F.col("license"))).alias("license"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
    )
    closed = F.col("reserved") & (F.size("licenses") == 0)
    return found.select(
        "doc_id",
        "digest",
        F.when(closed & F.col("digest").isNull(), PROPRIETARY).otherwise(F.col("license")).alias("license"),
        F.when(closed, F.array(F.lit(PROPRIETARY))).otherwise(F.col("licenses")).alias("licenses"),
    )
