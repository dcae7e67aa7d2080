"""DuckDB SQL queries over landed file metadata. Plain SQL cannot parse the binary contents."""

DOWNLOAD_LINKS = """
SELECT path, regexp_extract(share_url, '^[^?]*') || '?download=1' AS download_url
FROM report_files"""
