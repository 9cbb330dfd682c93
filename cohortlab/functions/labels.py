"""Label vocabularies and outcome codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# External subtype names and the training labels they stand for; every other
# value (claudin-low, NC, null, anything else) has no training label.
EXTERNAL_SUBTYPE_LABELS = {
    "LumA": "BRCA_LumA",
    "LumB": "BRCA_LumB",
    "Her2": "BRCA_Her2",
    "Basal": "BRCA_Basal",
    "Normal": "BRCA_Normal",
}


def harmonise(col: Column | str, mapping: dict[str, str] = EXTERNAL_SUBTYPE_LABELS) -> Column:
    """Recode labels through ``mapping``; a value outside it becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, c)


def event_flag(status: Column | str) -> Column:
    """``0:LIVING`` gives 0 and ``1:DECEASED`` gives 1; null stays null."""
    c = F.col(status) if isinstance(status, str) else status
    return F.substring_index(c, ":", 1).cast("int")


# Prefixes and suffixes by which a feature name is taken to be non-coding.
NONCODING_PREFIXES = ("LINC", "AL", "AC", "Y_RNA", "MIR")
NONCODING_SUFFIXES = ("-AS1", "-DT", "P1")


def looks_noncoding(name: Column | str) -> Column:
    """Name rule for non-coding features (a heuristic: some coding genes match)."""
    c = F.col(name) if isinstance(name, str) else name
    test = F.lit(False)
    for p in NONCODING_PREFIXES:
        test = test | c.startswith(p)
    for s in NONCODING_SUFFIXES:
        test = test | c.endswith(s)
    return test
