"""URI conversion for folders that tasks open directly through PyArrow, whose schemes sometimes differ from Spark's."""

from __future__ import annotations

from urllib.parse import urlsplit

_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "gs": "gs",
    **dict.fromkeys(("s3", "s3a", "s3n"), "s3"),
    **dict.fromkeys(("abfs", "wasb"), "abfs"),
    **dict.fromkeys(("abfss", "wasbs"), "abfss"),
}


def arrow_uri(uri: str) -> str | None:
    """Convert a fully qualified Hadoop URI to a PyArrow URI, or return ``None`` if the file system is unsupported."""
    parts = urlsplit(uri)
    if parts.scheme not in _SCHEMES:
        return None
    host = (
        parts.netloc.replace(".blob.core.", ".dfs.core.")
        if parts.scheme.startswith("wasb")
        else parts.netloc
    )
    return f"{_SCHEMES[parts.scheme]}://{host}{parts.path}"
