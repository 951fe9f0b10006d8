"""Find licence texts by the digest of their canonical form.

A text or line is reduced to what licences are compared by: lower case, no
punctuation, no copyright lines, one spelling of equivalent words.  Its digest
is joined with those of known licences, so only entire texts or entire lines
match, never a mention inside other prose.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that don't change a licence's meaning, and the one they are compared by.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "licence": "license",
    "licenced": "licensed",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "copyright owner": "copyright holder",
    "https": "http",
}

#: Notices and short licence texts by licence identifier.
KNOWN_LICENCES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This project is licensed under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under the BSD 3-Clause License.": "BSD-3-Clause",
    "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""": "ISC",
}

#: What follows "copyright" in the sentences of licences; anything else there names a holder.
_SENTENCE_WORDS = (
    "act|also|and|are|disclaimer|doctrines|holders?|if|in|including|interests?|is|laws?|licenses?|like|line|more|notices?|of|on|or|"
    "owners?|ownership|patent|permission|protection|resulting|statements?|the (?:library|program|software|work)|then|those|to|treaty"
)
#: The beginning of a line of plain words that says whose the copyright is.
_HOLDER = rf"(?:portions )?(?:(?:copyright|c)(?: (?:copyright|c|by|[0-9]{{4}})\b)+|copyright (?!(?:{_SENTENCE_WORDS})\b)\w)"
_COPYRIGHT_LINE = rf"^(?:all rights reserved$|{_HOLDER})"
#: A copyright line with the lines up to the next empty one, over which a long list of holders runs.
_COPYRIGHT_PARAGRAPH = rf"(?m)^ ?{_HOLDER}[^\n]*+(?:\n ?[^\n ][^\n]*+)*+"


def known_licences() -> dict[str, str]:
    """KNOWN_LICENCES and the entire texts in ``licence_texts``, a folder for each licence with the wordings in use."""
    folders = files("encore.llm").joinpath("licence_texts").iterdir()
    texts = {text.read_text("utf-8"): folder.name for folder in folders if folder.is_dir() for text in folder.iterdir()}
    return KNOWN_LICENCES | texts


def _with(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), build), 1)


def _one_spelling(words: Column, spellings: Mapping[str, str]) -> Column:
    """Plain words with equivalent spellings replaced; few texts hold one, the others only get searched."""
    same, any_word = words, F.lit(False)
    for word, plain in spellings.items():
        same = F.regexp_replace(same, rf"\b{word}\b", plain)
        any_word = any_word | words.contains(word)
    return F.when(any_word, same).otherwise(words)


def _own_lines(words: Column) -> Column:
    """The lines of plain words that have a word and aren't copyright lines."""
    lines = F.transform(F.split(words, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(_COPYRIGHT_LINE))


def unit_digests(text: Column) -> Column:
    """Digests of a text's canonical forms, as (whole, digest): of the whole text, then of each of its lines.

    Lines without a word and copyright lines are left out.  As holders may run
    over several lines, a text with a copyright line has a second whole form,
    without the paragraphs that begin with one.
    """
    plain = F.regexp_replace(F.lower(F.replace(text, F.lit("©"), F.lit(" c "))), r"[^\p{L}\p{N}\n]+", " ")
    unit = lambda whole, words: F.struct(F.lit(whole).alias("whole"), F.sha2(words, 256).alias("digest"))
    # Two words that a line break kept apart stand together now.
    pairs = {word: plain for word, plain in EQUIVALENT_WORDS.items() if " " in word}
    joined = lambda lines: _with(F.array_join(lines, " "), lambda words: _one_spelling(words, pairs))
    whole = lambda lines: F.array(unit(True, joined(lines)))

    def digests(words: Column) -> Column:
        units = _with(_own_lines(words), lambda own: F.concat(whole(own), F.transform(own, lambda line: unit(False, line))))
        without_holders = F.regexp_replace(words, _COPYRIGHT_PARAGRAPH, "")
        return F.when(words.rlike(rf"(?m)^ ?{_HOLDER}"), F.concat(units, whole(_own_lines(without_holders)))).otherwise(units)

    return _with(_with(plain, lambda words: _one_spelling(words, EQUIVALENT_WORDS)), digests)


def known_digests(spark: SparkSession, licences: Mapping[str, str]) -> DataFrame:
    """One row per distinct digest of the given licence texts: digest, licence."""
    rows = [F.struct(F.lit(text).alias("text"), F.lit(name).alias("licence")) for text, name in licences.items()]
    table = spark.range(1).select(F.explode(F.array(*rows)).alias("known")).select("known.*")
    whole = F.element_at(unit_digests(F.col("text")), 1)["digest"]
    return table.groupBy(whole.alias("digest")).agg(F.min("licence").alias("licence"))


def licence_scan(
    docs: DataFrame, licences: Mapping[str, str] | None = None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Documents that are, or contain as a line, a known licence: key, licence, whole_text, n_lines.

    One row per document and licence.  whole_text says whether the entire text
    is the licence, n_lines how many of its lines are.  NULL and empty texts
    match nothing; rows that repeat a key are counted together.
    """
    known = known_digests(docs.sparkSession, known_licences() if licences is None else licences)
    units = docs.select(F.col(key).alias("key"), F.explode(unit_digests(F.col(text))).alias("unit"))
    # A digest that can't be NULL keeps the join from computing it twice.
    units = units.select("key", "unit.whole", F.coalesce("unit.digest", F.lit("")).alias("digest"))
    found = units.join(known, "digest").groupBy("key", "licence")
    return found.agg(
        F.max("whole").alias("whole_text"), F.count(F.when(~F.col("whole"), 1)).alias("n_lines")
    ).withColumnRenamed("key", key)
