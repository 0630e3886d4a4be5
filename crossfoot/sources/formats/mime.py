"""Parse the headers and MIME parts of an RFC 822 message without raising on malformed input."""

from __future__ import annotations

import binascii
import re
from email.message import Message
from email.parser import BytesFeedParser, BytesParser
from email.policy import Compat32
from email.utils import collapse_rfc2231_value, getaddresses
from itertools import groupby

# Sentinel that cannot collide with a real disposition, since unfolded headers have no newlines.
UNPARSED = "unparsed\n"

_PARSER_BLOCK_BYTES = 8192
_WORD = r"=\?([^?*\s]+)(?:\*[^?\s]*)?\?([bBqQ])\?([^?]*)\?="
_ENCODED_WORD = re.compile(_WORD)
_ADJACENT_WORDS = re.compile(rf"{_WORD}(?:[ \t]*{_WORD})*")


class _PlainHeaderPolicy(Compat32):
    """Email policy that unfolds header values and decodes any raw bytes in them as UTF-8."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        text = value.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        text = text.replace("\r", "").replace("\n", "").lstrip(" \t")
        return text.rstrip() if name.lower() == "content-transfer-encoding" else text


def subject_and_sender(raw: bytes | None) -> tuple[str | None, str | None]:
    """Return the decoded subject and the lowercased first sender address, each None if missing."""
    message = BytesParser(policy=_PlainHeaderPolicy()).parsebytes(
        raw or b"", headersonly=True
    )
    subject = message["subject"]
    sender = message["from"]
    return subject and _ADJACENT_WORDS.sub(
        _decode_words, subject
    ), sender and _parse_address(sender)


def _parse_address(header: str) -> str:
    try:
        addresses = [address for _, address in getaddresses([header], strict=False)]
    except RecursionError:
        return ""
    # Prefer entries with "@": display name text before an unquoted comma parses as an address.
    return max(addresses, key=lambda address: "@" in address, default="").lower()


def _decode_words(run: re.Match) -> str:
    # Some mailers split a multibyte character across encoded words, so decode adjacent words
    # with the same charset together.
    return "".join(
        _decode_text(
            b"".join(_decode_word_payload(*word[1:]) for word in words), charset
        )
        for charset, words in groupby(
            _ENCODED_WORD.findall(run[0]), lambda word: word[0].lower()
        )
    )


def _decode_word_payload(encoding: str, payload: str) -> bytes:
    if encoding in "qQ":
        return binascii.a2b_qp(payload.encode(), header=True)
    try:
        return binascii.a2b_base64(payload.encode() + b"==")
    except binascii.Error:
        return payload.encode()


def _decode_text(data: bytes, charset: str) -> str:
    try:
        return _replace_surrogates(data.decode(charset, "replace"))
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")


def _replace_surrogates(text: str) -> str:
    """Replace lone surrogates, which some charsets can produce but UTF-8 cannot encode."""
    return re.sub("[\ud800-\udfff]", "�", text)


def extract_leaf_parts(raw: bytes | None) -> list[tuple[str | None, str | None, bytes]]:
    """Return the file name, disposition and decoded body of every leaf MIME part.

    Parts of forwarded messages are included. A message that is nested too deeply or has an
    unreadable boundary is returned as a single raw part with the disposition ``UNPARSED``.
    """
    if not raw:
        return []
    try:
        leaf_parts = [
            part for part in _parse_message(raw).walk() if not part.is_multipart()
        ]
    except (RecursionError, TypeError, ValueError):
        return [(None, UNPARSED, raw)]
    return [
        (
            _get_file_name(part),
            part["content-disposition"],
            part.get_payload(decode=True) or b"",
        )
        for part in leaf_parts
    ]


def _parse_message(raw: bytes) -> Message:
    # Parse incrementally. A single call would first build a text copy five times the input size.
    parser = BytesFeedParser(policy=_PlainHeaderPolicy())
    for start in range(0, len(raw), _PARSER_BLOCK_BYTES):
        parser.feed(raw[start : start + _PARSER_BLOCK_BYTES])
    return parser.close()


def _get_file_name(part: Message) -> str | None:
    try:
        name = part.get_param("filename", header="content-disposition")
        name = part.get_param("name") if name is None else name
        name = collapse_rfc2231_value(name) if isinstance(name, tuple) else name
    except (TypeError, ValueError):
        return None
    return name and _replace_surrogates(name)
