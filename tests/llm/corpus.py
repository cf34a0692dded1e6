"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from hearthmart.sources.tables import create_df_from_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": "th an er in on st ing ed re wh".split(),
    "south": "ción ma do que ll ra ñe os ta mi".split(),
    "east": "ст но ко ва ли ре жи да ть че".split(),
}

# Column names that operators use internally, plus case and special-character variants.
CONFLICTING_COLUMN_NAMES = (
    "Kept score count size key row slot _fields _KEY a.b`c".split()
)


def words(seed: int, num_words: int, lang: str = "north") -> list[str]:
    """Generate random words in a synthetic language. Short words repeat frequently."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 120, lang: str = "north") -> str:
    """Generate text with one sentence of up to twelve words per line."""
    tokens = words(seed, num_words, lang)
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``."""
    return create_df_from_tuples(spark, rows, schema).repartition(3)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(
        spark, [(index, text, "north", "web") for index, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ``id_col``."""
    return {row[id_col]: row for row in df.collect()}


LONG_DOC_WORD_COUNT = 250_000
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "north", "web"),
    (3, " \t\r\n ", "north", None),
    (4, generate_text(4, LONG_DOC_WORD_COUNT), "north", "web"),
    (5, generate_text(5), "north", "web"),
    (5, generate_text(5), "north", "web"),
    (6, generate_text(5), None, "news"),
    (None, generate_text(7, lang="south"), "south", "news"),
]
