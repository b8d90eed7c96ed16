"""Helpers for small test corpora. All words and deliberately corrupted texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tillhouse.sources.frames import create_small_dataframe

SYLLABLES = {
    "ka": "ka ki ku ta ti to ra ri na no mi su".split(),
    "ol": "ol ul el bra bre ds ng ö ß sch w h".split(),
    "zy": "zy ży cz sz pr wy ło dź je ść".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "12 34 !?",
    "é",
    "İ ΣΑΣ ǅ",
    "🐾 𝒳 漢字",
    "a\u00a0b\u2003c",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor block component_id digest document draw findings found host label n offset passages path
    rank score segment shard size sources start words
""".split()


def generate_text(seed, n_words, lang="ka"):
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def create_test_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return (
        create_small_dataframe(spark, rows, schema)
        .withColumns(extra_cols)
        .repartition(3)
    )
