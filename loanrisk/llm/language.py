"""Language identification by compression.

Each language has a dictionary: raw text of that language that a zstandard
compressor may refer back to.  A text compresses best with the dictionary whose
words and letter sequences it shares.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 16 * 1024
EXCERPT_CHARS = 1000
SAMPLE_PER_LANGUAGE = 32
LEVEL = 6
# A dictionary mostly helps at the start, so texts are compressed in pieces of its size.
PIECE_BYTES = DICTIONARY_BYTES
UNKNOWN = "und"

# Letters, and number signs like a superscript two, which only str.isalpha tells apart.
_SIGN = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    dictionaries: dict[str, bytes]
    level: int = LEVEL

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for language, content in sorted(self.dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=self.level)
            made[language] = zstandard.ZstdCompressor(
                level=self.level, dict_data=dictionary, write_content_size=False, write_dict_id=False
            )
        return made


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample: int = SAMPLE_PER_LANGUAGE,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Build one dictionary per language from excerpts of its texts.

    At most `sample` texts of a language, spread evenly by a hash of the id,
    contribute an excerpt each, from a hashed place in the text so that common
    openings do not fill the dictionary.  An excerpt has at most `excerpt_chars`
    characters, and the excerpts share DICTIONARY_BYTES evenly.  Rows whose
    text or language is null, or whose text has no letter, teach nothing.
    """
    text = F.col("text")
    rows = labelled.select(
        labelled[f"`{language_column}`"].alias("language"),
        labelled[f"`{text_column}`"].alias("text"),
        F.xxhash64(labelled[f"`{id_column}`"].cast("string")).alias("hash"),
    ).filter(F.col("language").isNotNull() & text.rlike(r"\p{L}"))
    chosen = (
        rows.groupBy("language", F.pmod("hash", F.lit(sample)).alias("part")).agg(F.min("hash").alias("hash")).drop("part")
    )
    places = F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("hash", F.lit("excerpt")), places) + 1).cast("int")
    excerpts = (
        rows.select("language", "hash", text.substr(start, F.lit(excerpt_chars)).alias("text"))
        .join(F.broadcast(chosen), ["language", "hash"])
        .dropDuplicates(["language", "hash"])
    )
    contents: dict[str, list[bytes]] = {}
    for row in sorted(excerpts.collect(), key=lambda r: (r["language"], r["hash"])):
        contents.setdefault(row["language"], []).append(row["text"].lower().encode() + b"\n")
    return LanguageModel({language: _share_dictionary(found) for language, found in contents.items()})


def _has_letter(text: str) -> bool:
    return any(sign[0].isalpha() for sign in _SIGN.finditer(text))


def _share_dictionary(contents: list[bytes]) -> bytes:
    """Join equal shares of the contents; what short ones leave goes to the longer ones."""
    shared = b""
    for k, content in enumerate(sorted(contents, key=len)):
        shared += content[: (DICTIONARY_BYTES - len(shared)) // (len(contents) - k)]
    return shared


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of `language` and `margin` for each text.

    `margin` is the share of bytes that the best dictionary saves over the
    second best, from 0 to 1.  Long texts are compressed in pieces, each with the
    whole dictionary, so that the margin does not shrink with length.  A text that is null or has no letter gets
    `und` and 0; so does every text when no language was learned.  With a
    single language the margin is 1.
    """

    @F.arrow_udf("language string, margin double")
    def identify(texts: pa.Array) -> pa.Array:
        compressors = model.compressors()
        languages, margins = [], []
        for value in texts:
            content = value.as_py()
            if not compressors or content is None or not _has_letter(content):
                languages.append(UNKNOWN)
                margins.append(0.0)
                continue
            data = content.lower().encode()
            pieces = [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), language) for language, c in compressors.items())
            languages.append(sizes[0][1])
            margins.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(margins, pa.float64())], ["language", "margin"]
        )

    return identify(text)
