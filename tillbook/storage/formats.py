"""Reader and writer options for lossless table round trips."""

import uuid

FILE_FORMATS = ("parquet", "csv")

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_options(file_format: str) -> dict[str, str]:
    """Return writer options. In CSV, null is written as an empty field and an empty string as a pair of quotes."""
    return dict(_CSV_DIALECT) if file_format == "csv" else {}


def read_options(file_format: str) -> dict[str, str]:
    """Return reader options. In CSV, a header mismatch or malformed field fails instead of producing nulls."""
    if file_format != "csv":
        return {}
    # Spark reads an unquoted empty field as nullValue, and any string equal to nullValue as null. The default
    # of "" would also convert empty strings to null, so use a random sentinel that appears in no file.
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return {**_CSV_DIALECT, **strict_options, "nullValue": uuid.uuid4().hex}
