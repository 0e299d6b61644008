"""Schemas for the corpus tables."""

from lastro.schemas.spec import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec(
    "labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}
)
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
