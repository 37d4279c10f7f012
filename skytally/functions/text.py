"""String normalization for matching names and phrases."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_phrase(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def normalize_name(text: Column) -> Column:
    """Apply Unicode NFC normalization and :func:`normalize_phrase`, so composed and decomposed accents compare equal.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply it to
    distinct names rather than to every reading.
    """

    @F.pandas_udf("string")
    def normalize_nfc(names):
        return names.str.normalize("NFC")

    return normalize_phrase(normalize_nfc(text))
