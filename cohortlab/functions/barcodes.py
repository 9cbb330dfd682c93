"""Barcode rules for sample and subject keys.

A sample barcode looks like ``SITE-CENTRE-SUBJECT-TYPEVIAL``.  The subject is
the first three ``-`` fields; the fourth field's first two characters give the
sample type, ``01`` being a primary tumour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIMARY_TUMOUR_CODE = "01"


def subject_id(barcode: Column | str) -> Column:
    """Text up to the third ``-``; the whole text when it has fewer.

    Idempotent: a subject id maps to itself.
    """
    return F.substring_index(F.col(barcode) if isinstance(barcode, str) else barcode, "-", 3)


def is_primary_tumour(barcode: Column | str, code: str = PRIMARY_TUMOUR_CODE) -> Column:
    """True when the fourth ``-`` field starts with ``code`` (case-sensitive).

    ``split_part`` yields an empty string for a missing field, so a barcode
    with fewer than four fields is false rather than an error.
    """
    col = F.col(barcode) if isinstance(barcode, str) else barcode
    return F.coalesce(F.split_part(col, F.lit("-"), F.lit(4)).startswith(code), F.lit(False))
