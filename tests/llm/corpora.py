"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"anchor body count fingerprint group key_hash key_id owner row slice value".split(),
    *"_number _record _repeats _row_id _words __repeats_found".split(),
    "odd.name",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mé",
        "tri",
        "un",
        "sch",
        "ß",
        "po",
        "the",
        "ri",
        "an",
        "zu",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows that cover edge cases.

    Includes nulls, blanks, ties, duplicate rows and ids, near duplicates, shared passages and
    periodic texts.
    """
    passage = generate_text(1, 70)
    article = generate_text(2, 300)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "two\xa0Words \x00 漢字 🙂\u2003\x1c"),
        (None, None),
        (None, f"{generate_text(3, 20)} {passage}"),
        (0, f"{generate_text(3, 20)} {passage}"),
        (-7, f"{passage} {generate_text(4, 30)}"),
        (10, article),
        (10, article),
        (10, generate_text(5, 80)),
        (11, article.upper()),
        (12, article.replace(" ", "\t ")),
        (13, f"{article[:900]} changed {article[900:]}"),
        (14, f"{generate_text(6, 90)} | {generate_text(6, 90)}"),
        (15, "ab " * 400),
        (16, "ab " * 55),
        (17, "z" * 401),
        (2**62, f"{generate_text(7, 40)} {passage} {generate_text(8, 40)}"),
    ]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def keeps_clashing_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def to_sorted_tuples(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
