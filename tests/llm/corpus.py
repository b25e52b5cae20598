"""Small synthetic corpora for the tests."""

import random
from collections import Counter

# Null, empty, blank, tied, duplicate, unusual Unicode and very long texts; a null ID; and an ID shared by two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n\x0b\x0c"),
    (4, "one"),
    (5, "The quick brown fox jumps over the lazy dog."),
    (5, "The quick brown fox jumps over the lazy dog."),
    (6, "The quick brown fox jumps over the lazy dog."),
    (7, "Größe\u00a0naïve İstanbul 東京 🙂\u0000\u2028 ΑΣ x\u0301"),
    (7, "Another text under the same id, with words of its own."),
    (None, "A text that has no id at all."),
    (
        8,
        "\n".join(
            " ".join(f"w{line * 37 + word}x" for word in range(20))
            for line in range(3000)
        ),
    ),
    (9, "z" * 200_000),
]
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "doc",
    "size",
    "count",
    "digest",
    "score",
    "words",
    "lines",
    "kept",
    "rate",
    "spans",
    "a.b",
)


def make_documents_df(spark, rows, n_partitions=3):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_clashing_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('extra', 1) AS `{name}`" for name in CLASHING_COLUMNS)
    )


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(
        repr(tuple(row)) for row in (rows if isinstance(rows, list) else rows.collect())
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


class TextGenerator:
    """Seeded generator of random text and word-level edits."""

    def __init__(self, seed=0, n_words=3000):
        self.random = random.Random(seed)
        letters = "abcdefghijklmnopqrstuvwxyzé"
        self.vocabulary = [
            "".join(self.random.choices(letters, k=self.random.randint(2, 9)))
            for _ in range(n_words)
        ]

    def words(self, n_words):
        return self.random.choices(self.vocabulary, k=n_words)

    def text(self, n_words):
        return " ".join(self.words(n_words))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for _ in range(n_edits):
            index = self.random.randrange(len(words))
            words[index : index + 1] = self.words(self.random.choice((1, 1, 1, 2)))
        return " ".join(words)
