"""Column expressions shared by every job."""

from assay_matrix.functions.codes import (
    DOCUMENTED_LABELS,
    inclusive_code,
    strict_code,
)
from assay_matrix.functions.text import (
    cid_from_text,
    clean_text,
    normalize_id_type,
)

__all__ = [
    "DOCUMENTED_LABELS",
    "inclusive_code",
    "strict_code",
    "cid_from_text",
    "clean_text",
    "normalize_id_type",
]
