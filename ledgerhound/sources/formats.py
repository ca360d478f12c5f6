"""File formats for table storage."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# Most of the data is random hexadecimal IDs, which Zstandard compresses and Snappy doesn't.
PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Quotes are escaped by doubling, null is an empty field and the empty string is a pair of quotes.
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so each must be small enough for one task.
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": "2000000"},
    # The default nullValue reads empty strings as null. Use a random sentinel that matches no real value.
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
)
