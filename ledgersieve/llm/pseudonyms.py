"""Replace personal data by pseudonyms of the same format.

A pseudonym depends only on the value and the secret. So equal values stay linked across documents, tasks
and runs without any table of values and without a shuffle, and different values stay different.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ledgersieve.llm.feistel import Cipher
from ledgersieve.llm.frames import column, map_texts, text_of, with_fields
from ledgersieve.llm.personal_formats import FORMATS, TELLTALE

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
_REWRITTEN = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN)})
_REWRITTEN_TYPE = (
    "struct<text string, spans array<struct<start bigint, end bigint, kind string>>>"
)


def pseudonymize(
    docs: DataFrame, secret: str, text: str = "text", *, reverse: bool = False
) -> DataFrame:
    """Rewrite the column ``text``, and add ``pii``: the start, end and kind of each pseudonym in it.

    Card and bank account numbers must pass their checksum, and social security numbers, phone numbers, IP
    addresses and dates their range checks; their pseudonyms do as well. E-mail addresses and credentials
    keep their pattern of letters and digits. With ``reverse``, the same secret gives the values back,
    though addresses stay in lower case and dates may gain or lose a leading zero.

    A text without findings, also a null or empty one, is unchanged and has no spans. Repeated rows are
    rewritten alike. A column named ``pii`` is replaced.
    """
    cipher = Cipher(secret, reverse)

    def rewrite(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            # Only texts that change are sent back.
            results = [(None, [])] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, TELLTALE)
            ).to_pylist():
                rewritten, spans = rewrite_text(texts[row].as_py(), cipher)
                if spans:
                    results[row] = (rewritten, spans)
            yield pa.array(results, _REWRITTEN)

    result = map_texts(text_of(text), rewrite, _REWRITTEN_TYPE)
    return with_fields(
        docs, **{text: coalesce(result["text"], column(text)), "pii": result["spans"]}
    )


def rewrite_text(text: str, cipher: Cipher) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with pseudonyms, and their spans in it. Of overlapping values the first, then the longest, counts."""
    parts, spans, read, written = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(
        _findings(text, cipher), key=lambda found: (found[0], -found[1])
    ):
        if start >= read:
            parts += [text[read:start], pseudonym]
            written += start - read + len(pseudonym)
            spans.append((written - len(pseudonym), written, kind))
            read = end
    return "".join([*parts, text[read:]]), spans


def _findings(text: str, cipher: Cipher) -> Iterator[tuple[int, int, str, str]]:
    for kind, pattern, rewrite in FORMATS:
        position = 0
        while match := pattern.search(text, position):
            pseudonym = rewrite(match, cipher)
            if pseudonym is not None:
                yield *match.span("value"), kind, pseudonym
            # A valid value may start inside a match that is not valid.
            position = match.start() + 1 if pseudonym is None else match.end()
