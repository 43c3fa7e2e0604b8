"""Detect credentials and use corpus-wide frequency to distinguish leaked secrets from copied examples.

A key that appears under many unrelated owners comes from documentation or a template. A high-entropy key with a single
owner is probably live. Candidates are therefore hashed and counted across the corpus by distinct repository and
owner, so multiple copies within one project count only once.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from quillcast.llm.spans import mask_spans
from quillcast.llm.tables import sanitised_text
from quillcast.llm.tasks import make_text_udf
from quillcast.operators.joins import salted_join
from quillcast.session import materialize

BASE_KINDS = ("assign", "access", "hex")

# Regex for each kind of secret. The secret value is the last capture group, or the whole match if there is none.
_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "vendor": r"\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_)[A-Za-z0-9_-]{20,}",
    "bearer": r"\b(?:Bearer|Basic) ([A-Za-z0-9+/_.=-]{20,})",
    "signed_token": r"\beyJ[A-Za-z0-9_-]{8,512}\.eyJ[A-Za-z0-9_.-]{16,}",
    "url_password": r"://[\w.~%+-]{1,64}:([^\s/@]{8,128})@",
    "private_key": r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]{39,}[A-Za-z0-9+/=])",
}
_MIN_ASSIGNED_VALUE_LENGTH = 12
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{5}|\$\{|\{\{"
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.2
# A hex string counts as a credential rather than a checksum only if a keyword closely precedes it on the same line.
_CREDENTIAL_KEYWORDS = (
    "key|secret|token|password|passwd|auth|authorization|credential|bearer"
)
_CREDENTIAL_KEYWORD_PATTERN = re.compile(
    rf"(?i)(?:{_CREDENTIAL_KEYWORDS})s?(?![a-z]).*\Z"
)
_KEYWORD_WINDOW_CHARS = 32
# Code identifiers: dotted names, snake_case or camelCase.
_IDENTIFIER = re.compile(
    r"(?:_*(?:[A-Z]?[a-z]{2,}|[A-Z]{2,})(?:[._]+(?:[A-Z]?[a-z]+|[A-Z]+)|[A-Z][a-z]{2,})+)\.?"
)

_CANDIDATE_SCHEMA = "start int, place int, kind string, end int, value_start int, value_end int, digest binary, look string"
_CANDIDATE_TYPES = {"int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_CANDIDATE_LIST_TYPE = pa.list_(
    pa.struct(
        [
            (n, _CANDIDATE_TYPES[t])
            for n, t in map(str.split, _CANDIDATE_SCHEMA.split(", "))
        ]
    )
)
_OUTPUT_FIELDS = (
    "kind",
    "start",
    "end",
    "value_start",
    "value_end",
    "verdict",
    "n_owners",
    "n_repositories",
)


class OwnershipConfig(NamedTuple):
    """Owner and repository column names, and the minimum counts for classifying a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``secrets`` column listing the credentials in each full text, sorted by start offset and then by kind.

    Each entry has a ``kind``, the ``start`` and ``end`` of the match, the offsets of the value within it, the
    ``n_owners`` and ``n_repositories`` with the same value, and a ``verdict``. The first applicable verdict is used:
    ``example`` if widely copied, ``placeholder`` if it does not look random, ``ordinary`` for a number, checksum or
    code, and otherwise ``live``. ``BASE_KINDS`` are always reported; other kinds are reported only when live.

    Null and empty texts have no secrets. Null owners count as a single owner, and each owner's null repositories as a
    single repository; a missing column is treated as null. Duplicate rows are preserved and do not affect the counts.
    Empty input gives empty output. Other columns pass through, and an existing ``secrets`` column is replaced. Only
    rows with candidates are materialized and shuffled.
    """
    clean, classified = _classify_secrets(documents, ownership)
    passthrough_columns = [
        col("document")[name].alias(name) for name in clean.drop("secrets").columns
    ]
    empty_secrets = array().cast(classified.schema["secrets"].dataType)
    return (
        clean.drop("secrets")
        .withColumn("secrets", empty_secrets)
        .union(classified.select(*passthrough_columns, "secrets"))
    )


def mask_live_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Mask the values that ``find_secrets`` classifies as live, preserving all rows and columns."""
    clean, classified = _classify_secrets(documents, ownership)
    live_spans = transform(
        F.filter("secrets", lambda secret: secret["verdict"] == "live"),
        lambda x: struct(
            x["kind"].alias("kind"),
            x["value_start"].alias("start"),
            x["value_end"].alias("end"),
        ),
    )
    updated_columns = [
        name for name in documents.columns if name in ("text", "n_chars")
    ]
    masked = mask_spans(
        classified.withColumns(
            {name: col("document")[name] for name in updated_columns}
        ),
        live_spans,
    )
    return clean.union(
        masked.select(
            [
                name if name in updated_columns else col("document")[name]
                for name in documents.columns
            ]
        )
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute ``n_owners`` and ``n_repositories`` per ``digest``, aggregating in stages to limit skew from hot keys."""
    distinct_sources = candidates.select("digest", "owner", "repository").distinct()
    by_owner = distinct_sources.groupBy("digest", "owner").agg(
        F.count("*").alias("n_repositories")
    )
    totals = F.count("*").alias("n_owners"), F.sum("n_repositories").alias(
        "n_repositories"
    )
    return by_owner.groupBy("digest").agg(*totals)


def _classify_secrets(
    documents: DataFrame, ownership: OwnershipConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows without candidates, and the remaining rows as a ``document`` struct with its ``secrets``."""
    # If the UDF were deterministic, Spark would re-evaluate it for the filter below in a second Python worker per task.
    scan_udf = make_text_udf(
        _scan, f"array<struct<{_CANDIDATE_SCHEMA}>>"
    ).asNondeterministic()
    # Once materialized, the generated row ids are a unique key even if document ids are missing or duplicated.
    scanned = documents.select(
        monotonically_increasing_id().alias("row"),
        struct("*").alias("document"),
        _column_or_null(documents, ownership.owner).alias("owner"),
        _column_or_null(documents, ownership.repository).alias("repository"),
        scan_udf(sanitised_text()).alias("candidates"),
    )
    flagged = materialize(scanned.where(isnotnull("candidates")))
    candidates = flagged.select("row", "owner", "repository", inline("candidates"))

    has_many_owners = col("n_owners") >= ownership.example_owners
    is_example = has_many_owners & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = when(is_example, "example").otherwise(col("look"))
    sorted_secrets = array_sort(
        collect_list(struct("start", "place", struct(*_OUTPUT_FIELDS).alias("secret")))
    )
    secrets_by_row = (
        salted_join(candidates, count_owners_and_repositories(candidates), ["digest"])
        .withColumn("verdict", verdict)
        .where(col("kind").isin(*BASE_KINDS) | (col("verdict") == "live"))
        .groupBy("row")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    classified = flagged.join(secrets_by_row.hint("merge"), "row", "left")
    clean = documents.where(
        ~make_text_udf(_matches_secret_pattern, "boolean")(sanitised_text())
    )
    return clean, classified.select(
        "document", coalesce("secrets", array()).alias("secrets")
    )


def _column_or_null(documents: DataFrame, name: str) -> Column:
    return col(name) if name in documents.columns else lit(None).cast("string")


def _matches_secret_pattern(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, "|".join(_PATTERNS.values()))


def _scan(texts: pa.Array) -> pa.Array:
    """Return the candidates for each text that matches a secret pattern, and null for all other texts."""
    rows = zip(texts, _matches_secret_pattern(texts).to_pylist())
    return pa.array(
        [
            find_candidates(text.as_py()) if has_match else None
            for text, has_match in rows
        ],
        _CANDIDATE_LIST_TYPE,
    )


def find_candidates(text: str) -> list[tuple]:
    """Return the leftmost non-overlapping matches of each pattern, with each secret value replaced by its hash."""
    candidates = []
    for pattern_index, (kind, pattern) in enumerate(_PATTERNS.items()):
        for match in re.finditer(pattern, text, re.ASCII):
            group = match.lastindex or 0
            value = match[group]
            if kind != "assign" or len(value) >= _MIN_ASSIGNED_VALUE_LENGTH:
                digest = hashlib.sha256(value.rstrip(".").encode()).digest()[:16]
                verdict = _classify_candidate(kind, match, value)
                candidates.append(
                    (
                        match.start(),
                        pattern_index,
                        kind,
                        match.end(),
                        *match.span(group),
                        digest,
                        verdict,
                    )
                )
    return candidates


def _classify_candidate(kind: str, match: re.Match, value: str) -> str:
    """Return a candidate's provisional verdict, which applies unless the value is a widely copied example."""
    if not looks_random(value):
        return "placeholder"
    text, (start, end) = match.string, match.span(match.lastindex or 0)
    if kind == "hex" and (
        value.isdigit()
        or not _CREDENTIAL_KEYWORD_PATTERN.search(
            text, max(0, start - _KEYWORD_WINDOW_CHARS), start
        )
    ):
        return "ordinary"
    is_quoted = text[start - 1 : start] in ("'", '"')
    is_code = text[end : end + 1] in ("(", "[") or _IDENTIFIER.fullmatch(value)
    return "ordinary" if kind == "assign" and is_code and not is_quoted else "live"


def looks_random(value: str) -> bool:
    """Return whether a value has enough entropy for a generated credential and contains no placeholder marker."""
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER.search(value)
