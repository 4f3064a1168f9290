"""Brute-force reference implementations in plain Python."""

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import File, Line
from tillbook.sources import tables
from tillbook.sources.footers import ARROW_LINE_SCHEMA


def _parse_parquet_file(content):
    try:
        table = pq.ParquetFile(pa.BufferReader(content)).read()
    except (pa.ArrowException, OSError):
        return File("unreadable", None, content)
    schema_mismatches = {
        "columns": sorted(table.schema.names) != sorted(ARROW_LINE_SCHEMA.names),
        "order": table.schema.names != ARROW_LINE_SCHEMA.names,
        "types": table.schema.types != ARROW_LINE_SCHEMA.types,
        "nullability": table.schema != ARROW_LINE_SCHEMA,
    }
    problem = next(
        (name for name, differs in schema_mismatches.items() if differs), None
    )
    return File(
        problem,
        [Line(*map(row.get, Line._fields)) for row in table.to_pylist()],
        content,
    )


def read_bucket_files(data_dir):
    """Fully read each Parquet file in the data directory's bucket and return the files by object key."""
    objects = pq.read_table(tables.table_path(data_dir, tables.OBJECTS)).to_pydict()
    contents = zip(objects["object_key"], objects["file_bytes"])
    return {
        key: _parse_parquet_file(content)
        for key, content in contents
        if key.lower().endswith(".parquet")
    }


def row_class(entry):
    if entry.is_cancelled:
        return "cancellation"
    return "sale" if min(entry.quantity, entry.unit_price) > 0 else "adjustment"


def control_totals(key, file):
    """Return the status and control totals that ingestion should record for a file."""
    if file.problem:
        return (key, "set_aside", None, None, None, None)
    class_counts = Counter(map(row_class, file.lines))
    total_amount = sum(entry.line_amount for entry in file.lines)
    return (
        key,
        "loaded",
        class_counts["sale"],
        class_counts["cancellation"],
        class_counts["adjustment"],
        total_amount,
    )


def pagerank(edges, iterations):
    """Run weighted PageRank on an undirected graph and return (node, degree, score) tuples."""
    adjacency = defaultdict(dict)
    for src, dst, weight in edges:
        adjacency[src][dst] = adjacency[dst][src] = weight
    weighted_degree = {
        node: sum(weights.values()) for node, weights in adjacency.items()
    }
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        inflows = {
            node: sum(
                scores[neighbour] * weight / weighted_degree[neighbour]
                for neighbour, weight in weights.items()
            )
            for node, weights in adjacency.items()
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * inflow
            for node, inflow in inflows.items()
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]
