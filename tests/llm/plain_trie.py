"""Reference prefix trie implementation and synthetic test conversations."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql.functions import lit

_TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_conversations(spark, rows):
    """Build a DataFrame from (id, turn, role, text) rows, adding columns whose names collide with the operator's."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_TURNS_SCHEMA.names, row)) for row in rows], _TURNS_SCHEMA
        )
    )
    conflicting_columns = "depth prefix parent shared last content chars range key_0 place tie own".split()
    return df.withColumns(dict.fromkeys(conflicting_columns, lit("other"))).repartition(
        3
    )


def generate_branching_turns(seed, count):
    """Generate short conversations from a few distinct turns, so that many share a prefix."""
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("use", "rhi"),
        ("bot", "hi"),
        (None, "é👩"),
        ("user", None),
    ]
    return [
        (conv_id, turn, *rng.choice(turns))
        for conv_id in range(-5, count)
        for turn in range(rng.randint(1, 7))
    ]


def reference_nodes(paths):
    """Return one row per trie node.

    Each row holds the smallest member id, depth, parent's smallest member id, member, child and leaf counts,
    characters saved by prefix sharing, and a hash of the ids of the conversations that end at the node.
    """
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    leaf_counts, saved_chars, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_chars[node] = (len(ids) - 1) * len(node[-1][1] if node else "") + sum(
            saved_chars[child] for child in child_nodes
        )
        terminal_hash = hashlib.sha256(
            ",".join(
                str(conv_id) for conv_id in ids if len(paths[conv_id]) == len(node)
            ).encode()
        ).hexdigest()
        parent_id = members[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved_chars[node],
                terminal_hash,
            )
        )
    return rows


def reference_paths(rows):
    paths = defaultdict(list)
    cleaned = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in cleaned if row[0] is not None
    ):
        paths[conv_id].append((role, text))
    return dict(paths)
