"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from random import Random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "text_hash",
    "row",
    "node",
    "size",
    "group",
    "copies",
    "leading",
    "label",
    "_slice",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two  spaces,\r\n\n and a no-break  space. It's   wide!! ",
    "ÀB Éé 日本語のテキスト 🙂🙂 \x00 <|endoftext|> <s>",
    "x" * 5000,
    " " * 100,
]


def prose(seed, num_words):
    rng = Random(seed)
    syllables = "ka lo mi ren tu sha ve don pi ul er an".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_table(rows):
    """Build an Arrow ``documents`` table from (doc_id, text[, source]) tuples, filling in the other columns."""
    full_rows = [
        (doc_id, text, "xx", (*source, "web")[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows, clashing=False):
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def brute_force_component_labels(keys, has_edge):
    """For each index in ``keys``, return the minimum key in its connected component, computed by brute force."""
    components = []
    for node in range(len(keys)):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, member) for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [[node, *sum(adjacent, [])]]
    labels = {
        node: min(keys[member] for member in component)
        for component in components
        for node in component
    }
    return [labels[node] for node in range(len(keys))]


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        diagonal, row[0] = row[0], i
        for j, target_char in enumerate(target, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (source_char != target_char)
            )
    return row[-1]


def add_typos(rng, text, num_edits, alphabet="abé🙂"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text
