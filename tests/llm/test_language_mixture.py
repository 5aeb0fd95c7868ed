"""What languages are learned from tables where some are rare; the texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skywarden.llm.language_mixture import fit_languages, language_of

LETTERS = {"common": "abcdef", "rare": "uvwxyz", "other": "klmnop"}


def text_of(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(40))


def test_rare_languages_are_learned_and_a_dirty_column_is_bounded(spark):
    rng = random.Random(2)
    rows = [(text_of(lang, rng), lang) for lang, n in (("common", 3000), ("other", 400), ("rare", 4)) for _ in range(n)]
    rows += [(None, "rare"), ("text without a language", None), (text_of("rare", rng), "typo")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(docs, max_rows=50, max_languages=3)
    assert model.names == ["common", "other", "rare"]
    asked = spark.createDataFrame([(text_of(lang, rng), lang) for lang in LETTERS for _ in range(20)], "text string, lang string")
    assert asked.where(language_of(F.col("text"), model)["lang"] != F.col("lang")).count() == 0
