"""Small synthetic corpora for the tests."""

import random

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\r\n\x00",
    "É😀 İ b ▁",
    "same text",
    "same text",
]


def words(seed, count):
    """Generate random words. Short words repeat most often."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def sentence(seed, count=12):
    return " ".join(words(seed, count)).capitalize() + "."


def make_documents(spark, texts):
    """Create a documents DataFrame with each text's index as its `doc_id`."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def table(spark, rows, schema):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def collect_column(df, column, order_by="doc_id"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def reference_connected_components(nodes, edges):
    """Compute connected components by minimum label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
