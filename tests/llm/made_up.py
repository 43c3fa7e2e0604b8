"""Small test corpora. All text, including the malformed samples, is synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, combinations, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tu sa vor pe di nal é bü to ri an we".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 8) for rank in range(len(WORDS))))

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "ids decoded n_tokens size shard slot group spans secrets score digest row document block class kept".split()


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(
        random.Random(str(seed)).choices(
            WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


def replace_random_words(text: str, seed: object, fraction: float) -> str:
    """Replace a fraction of the words in ``text`` with random words."""
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n  ",
    "x",
    "It's  we'll  'RE 'tis, don't!\n\nNext?  \n  line ",
    "Straße İSTANBUL ΟΔΟΣ é   no  break  　 x\x1f y\x85 z",
    "漢字かな交じり文 ١٢٣ 12345 ½ 👩‍👩‍👧 \0 � ՘ \U00011de0",
    "a<|endoftext|>b   <|endoftext|> <|startoftext|> <|ENDOFTEXT|> ~ ~~ x~",
    "a" * 5000,
    "ab" * 700 + " " * 900 + "!" * 800,
    generate_text("long", 40_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, with a null ``source`` and all ``CONFLICTING_COLUMNS``."""
    ids, texts = list(zip(*rows)) or ((), ())
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    extra_columns = {
        "source": lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
        "a.b": lit(1),
    }
    return df.withColumns(
        extra_columns | {name: lit("other") for name in CONFLICTING_COLUMNS}
    ).repartition(2)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return a row per edge-case text, plus a duplicate row and a row with a null id."""
    return [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), (None, "no id")]


def reference_connected_components(
    contents: dict[int, object], is_linked: Callable[[object, object], bool]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component by comparing all pairs."""
    labels = {key: key for key in contents}
    for left, right in combinations(contents, 2):
        if labels[left] != labels[right] and is_linked(contents[left], contents[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def reference_edit_distance(
    left: Sequence, right: Sequence, substitution: int = 1
) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + substitution * (left_item != right_item),
                )
            )
    return row[-1]
