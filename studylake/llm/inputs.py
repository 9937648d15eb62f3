"""Names and schemas of the corpus input tables in a data directory."""

from studylake.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
# Binary (0/1) labels for a subset of the documents.
LABELS = InputTable("labels", "doc_id long, quality int, toxic int")
# Evaluation items that must not leak into the training data.
BENCHMARK = InputTable("benchmark", "item_id long, text string")
EMBEDDINGS = InputTable("embeddings", "vec_id long, embedding array<double>")
