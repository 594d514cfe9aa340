"""Helpers for building small test corpora. All text is synthetic."""

from itertools import combinations
from random import Random

from tests.support import make_df

WORDS = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiou"
    for c in ("", "n", "ré", "sto", "ß")
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "word bits row cuts lost listed node root start end line label score tile rank".split()


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(Random(seed).choices(WORDS, k=num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts or (id, text) pairs and add `CONFLICTING_COLUMNS`."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    )


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            new_root, old_root = sorted([roots[left], roots[right]])
            roots.update(
                {node: new_root for node, root in roots.items() if root == old_root}
            )
    return roots


def make_shingles(sequence, width: int) -> set:
    starts = range(max(len(sequence) - width + 1, min(len(sequence), 1)))
    return {tuple(sequence[start : start + width]) for start in starts}


def are_similar(left: set, right: set, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )
