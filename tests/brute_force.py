"""Pure-Python reference parsers for the file formats, used to verify the Spark jobs."""

import io
import re
import zipfile


def split(line: str, separator: str) -> list[str]:
    tokens, fields = line.split(separator), []
    while tokens:
        token = tokens.pop(0)
        closing_index = next(
            (i for i, candidate in enumerate(tokens) if candidate.endswith('"')), None
        )
        if (
            token.startswith('"')
            and not token[1:].endswith('"')
            and closing_index is not None
        ):
            token = separator.join([token, *tokens[: closing_index + 1]])[1:-1]
            del tokens[: closing_index + 1]
        fields.append(token)
    return fields


def records(content: bytes, separator: str) -> list[dict[str, str | None]]:
    lines = [line.removesuffix("\r") for line in content.decode("latin1").split("\n")]
    header, *rows = [split(line, separator) for line in lines if line.strip(" ")] or [
        []
    ]
    columns = [name.lower() for name in header]
    padded_rows = (row + [""] * len(columns) for row in rows)
    return [
        {name: row[columns.index(name)] or None for name in columns}
        for row in padded_rows
    ]


def integer(text: str | None, bits: int = 32) -> int | None:
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def extract_schools_member(
    content: bytes,
) -> tuple[str, str | None, bytes | None, str | None]:
    """Return the status, member name, member bytes and, if the member is missing, a ZIP listing."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for name in archive.namelist():
            if name.upper().split("/")[-1] == "ESCOLAS.CSV":
                return "extracted", name, archive.read(name), None
    except zipfile.BadZipFile:
        return "unreadable", None, None, None
    return "no_member", None, None, ",".join(archive.namelist()[:20])
