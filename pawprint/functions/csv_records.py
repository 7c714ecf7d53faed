"""RFC 4180 record rules for comment export files, as small per-value helpers.

A field that starts with a double quote is quoted: it may hold commas and line breaks, and a
doubled quote inside it stands for one quote. Quotes inside an unquoted field are literal. A
record ends at a line break outside quotes. A closing quote followed by anything other than a
comma or the record end, or a quote that never closes, makes the record 'bad_quote'.

Spark applies the rules as the regular expressions below. ``line_end_inside_quotes`` and
``parse_record`` state the same rules as a character-by-character state machine; tests check the
expressions against them.
"""

from __future__ import annotations

START, PLAIN, QUOTED, QUOTE_SEEN = 0, 1, 2, 3

OK, BAD_FIELD_COUNT, BAD_QUOTE = "ok", "bad_field_count", "bad_quote"


def _step(state: int, ch: str) -> int:
    if state == START:
        if ch == '"':
            return QUOTED
        return START if ch == "," else PLAIN
    if state == PLAIN:
        return START if ch == "," else PLAIN
    if state == QUOTED:
        return QUOTE_SEEN if ch == '"' else QUOTED
    # QUOTE_SEEN: a doubled quote re-enters the field, a comma ends it, anything else is bad.
    if ch == '"':
        return QUOTED
    return START if ch == "," else PLAIN


# The same rule as regular expressions (Java syntax, for Spark's rlike), one per entering state.
# QUOTED_BODY is the inside of a quoted field: no quote except doubled ones, written so that
# the repeated group only loops per doubled quote and possessively, so long lines do not
# backtrack. A closing quote may be followed by other text up to the next comma.
QUOTED_BODY = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{QUOTED_BODY}"(?:[^",][^,]*+)?|[^",][^,]*+|)'
# The line break after the line is inside quotes, for a line starting a new record ...
ENDS_INSIDE_FROM_RECORD_START = f'^(?:{_FIELD},)*+"{QUOTED_BODY}\\z'
# ... and for a line that starts inside a quoted field.
ENDS_INSIDE_FROM_INSIDE = f'^{QUOTED_BODY}(?:"(?:[^",][^,]*+)?,(?:{_FIELD},)*+"{QUOTED_BODY})?\\z'


# A well-quoted record: fields separated by commas, each quoted (closing quote followed by a
# comma or the record end), unquoted (not starting with a quote) or empty.
_STRICT_FIELD = f'(?:"{QUOTED_BODY}"|[^",][^,]*+|)'
WELL_QUOTED_RECORD = f'^(?:{_STRICT_FIELD},)*+{_STRICT_FIELD}\\z'
# One field of a well-quoted record, starting at the record start or right after a comma.
RECORD_FIELD = f'(?:^|(?<=,))({_STRICT_FIELD})'


def line_end_inside_quotes(line: str, starts_inside: bool) -> bool:
    """Whether the line break after ``line`` falls inside a quoted field.

    ``starts_inside`` says whether the line itself begins inside a quoted field (the previous
    line break was inside quotes) or at the start of a new record.
    """
    state = QUOTED if starts_inside else START
    for ch in line:
        state = _step(state, ch)
    return state == QUOTED


def parse_record(text: str, n_fields: int = 3) -> tuple[str, list[str | None] | None]:
    """(status, fields) of one record's text; fields are None unless the status is 'ok'.

    An empty field, quoted or not, becomes None.
    """
    fields: list[str] = []
    buf: list[str] = []
    state = START
    bad = False
    for ch in text:
        if state == START:
            if ch == '"':
                state = QUOTED
            elif ch == ",":
                fields.append("")
            else:
                buf.append(ch)
                state = PLAIN
        elif state == PLAIN:
            if ch == ",":
                fields.append("".join(buf))
                buf = []
                state = START
            else:
                buf.append(ch)
        elif state == QUOTED:
            if ch == '"':
                state = QUOTE_SEEN
            else:
                buf.append(ch)
        else:
            if ch == '"':
                buf.append('"')
                state = QUOTED
            elif ch == ",":
                fields.append("".join(buf))
                buf = []
                state = START
            else:
                bad = True
                buf.append(ch)
                state = PLAIN
    if state == QUOTED:
        bad = True
    fields.append("".join(buf))
    if bad:
        return BAD_QUOTE, None
    if len(fields) != n_fields:
        return BAD_FIELD_COUNT, None
    return OK, [f if f != "" else None for f in fields]
