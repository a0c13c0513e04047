"""Small test corpora. All texts are synthetic."""

import random

from shelfcast.session import create_small_dataframe

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    rank variant row words lines start spans block node first score kept fingerprint seed item
    value label n_removed component_id
""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a string of random words determined by `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def create_df(spark, rows, schema: str = DOCS_SCHEMA, partitions: int = 3):
    """Create a repartitioned DataFrame with extra columns to test for name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(partitions)
    return df.selectExpr(
        "*", *[f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(rows) -> list:
    """Sort rows deterministically, allowing for null values."""
    return sorted(rows, key=repr)


def rank(doc_id: int | None) -> float:
    """Return a document's sort key, ordering by ID with nulls last."""
    return float("inf") if doc_id is None else doc_id


def runs(mask: list[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of true values."""
    adjacent_pairs = zip([False, *mask], [*mask, False])
    boundaries = [
        ix
        for ix, (previous, current) in enumerate(adjacent_pairs)
        if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def find_component_roots(edges) -> dict:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def make_overlapping_docs(seed: int = 0) -> list[tuple]:
    """Generate documents with overlapping passages, plus a range of edge cases."""
    rng = random.Random(seed)
    passages = [random_text(1000 + ix, rng.randint(5, 90)) for ix in range(12)]
    rows = []
    for doc_id in rng.sample(range(100, 1000), 60):
        parts = [random_text(doc_id, rng.randint(0, 30))]
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            parts += [
                passage[rng.randint(0, 20) :],
                random_text(rng.random(), rng.randint(0, 4)),
            ]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(parts)))
    return rows + [
        (-5, passages[0]),
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "a" * 5000),
        (5, "a" * 100),
        (6, "ab cd " * 300),
        (7, "x " + "ab cd " * 40 + "y"),
        (8, "\0" * 150 + "\1" + "\0" * 99),
        (9, "😀 語 " * 60),
        (10, random_text(10, 60_000)),
        (11, random_text(10, 60_000)[-3000:]),
        (12, (random_text(12, 9) + "\n") * 30),
        (2000, rows[0][1]),
        (None, passages[1] + " " + random_text(13, 40)),
    ]
