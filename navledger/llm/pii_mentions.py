"""Extract PII mentions from a single text: rule-based seeds and other candidates.

All scans run in time linear in the text length, regardless of content.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, compress

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The published formats of AWS access key ids, GitHub tokens and Stripe secret keys.
_API_KEY_PATTERN = (
    "A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|[rs]k_live_[A-Za-z0-9]{24,}"
)
# Texts that do not match this pattern contain no seeds or candidates.
PREFILTER_PATTERN = f"[0-9@]|{_API_KEY_PATTERN}"

# A candidate is an API key, or a token containing a digit or an at sign plus any short digit
# groups that follow it.
_DIGIT_GROUP_PATTERN = r"\([0-9]{1,5}\)|[0-9]{1,5}(?:-[0-9]{1,5})*+(?!\w|\.[0-9])"
_CANDIDATE_RE = re.compile(
    rf"(?<![\w@.+/-])[A-Za-z_.+/-]*+[0-9@][\w@.+/-]*+(?:(?<=[0-9)]) (?:{_DIGIT_GROUP_PATTERN}))*"
    rf"|\b(?:{_API_KEY_PATTERN})\b"
)
MIN_CANDIDATE_LENGTH = 6

# Suffixes of config keys that hold credentials.
_CREDENTIAL_NAMES = "token|secret|password|passwd|(?:api|access|secret|private)[_-]?key"
_CREDENTIAL_PREFIX_RE = re.compile(
    rf"(?:{_CREDENTIAL_NAMES})[\"']? *+[=:] *+[\"']?\Z", re.IGNORECASE
)
# Seeds are redacted everywhere, so shorter values such as 123456 would cause false positives.
MIN_CREDENTIAL_LENGTH = 16

_CONTEXT_CHARACTERS = 48
_WORD_THEN_SEPARATOR_RE = re.compile(r"[^\W\d]+[\W\d]*")
_SEPARATOR_THEN_WORD_RE = re.compile(r"[\W\d]*+[^\W\d]+")
_STRIP_NON_LEXICAL = str.maketrans("", "", string.digits + string.whitespace)

_WORD_RE = re.compile(r"[^\W\d]+")
_TOKEN_RE = re.compile(r"\w++(?:[@.+/-]\w++)*+")
_OUTSIDE_WORD_RE = re.compile(r"(?<!\w)|(?!\w)")
_SLOT_AFTER, _SLOT_BEFORE = 1, 2

Span = tuple[str | None, int, int]


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


_SEED_RULES = {
    "ip": (_IP_RE, _is_ip),
    "card": (_CARD_RE, _is_card),
    "phone": (_PHONE_RE, _is_phone),
}
SEED_KINDS = ("email", *_SEED_RULES)


def _find_email_spans(text: str) -> Iterator[Span]:
    # Scan backwards from the at sign to avoid trying every letter as a start position.
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def find_seed_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each email address, IP address, card and phone number.

    Each kind is matched independently, leftmost first and without overlap. A match that fails
    validation is dropped, and its substrings are not retried.
    """
    return [*_find_email_spans(text)] + [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _SEED_RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def get_seed_family(text: str, start: int, end: int) -> str | None:
    """Return the candidate's seed family if it is certain to be PII, otherwise None.

    An API key in a published format, or a long value in an assignment such as ``api_key = "..."``,
    is a ``credential``. A value that a rule missed only because of an adjacent number gets that
    rule's kind.
    """
    value = text[start:end]
    prefix = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    is_assigned = len(value) >= MIN_CREDENTIAL_LENGTH and _CREDENTIAL_PREFIX_RE.search(
        prefix
    )
    if is_assigned or re.fullmatch(_API_KEY_PATTERN, value):
        return "credential"
    return next(
        (kind for kind, *span in find_seed_spans(value) if span == [0, len(value)]),
        None,
    )


def _make_no_overlap_check(spans: list[Span]) -> Callable[[int, int], bool]:
    sorted_spans = sorted((start, end) for _, start, end in spans)
    running_max_end = [0, *accumulate((end for _, end in sorted_spans), max)]
    return (
        lambda start, end: running_max_end[bisect_left(sorted_spans, (end,))] <= start
    )


def find_candidate_spans(text: str, seeds: list[Span]) -> Iterator[Span]:
    """Yield a span with kind None for each identifier-like value that overlaps no seed."""
    is_disjoint = _make_no_overlap_check(seeds)
    for match in _CANDIDATE_RE.finditer(text):
        start = match.end() - len(match[0].lstrip("./-"))
        end = match.start() + len(match[0].rstrip(".+/-"))
        if end - start >= MIN_CANDIDATE_LENGTH and is_disjoint(start, end):
            yield None, start, end


def listed_spans(
    lengths: list[int], is_listed: Callable[[str], bool], text: str
) -> set[tuple[int, int]]:
    """Return ``(start, end)`` for listed values of the given lengths that do not split a word."""
    boundaries = {match.start() for match in _OUTSIDE_WORD_RE.finditer(text)}
    return {
        (start, start + length)
        for length in lengths
        for start in boundaries
        if start + length in boundaries and is_listed(text[start : start + length])
    }


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span, e.g. ``me at _``, ``at _`` and ``at _ after``."""
    left = _WORD_THEN_SEPARATOR_RE.findall(
        text[max(0, start - _CONTEXT_CHARACTERS) : start]
    )
    right = _SEPARATOR_THEN_WORD_RE.findall(text[end : end + _CONTEXT_CHARACTERS])
    tokens = ["^", "^", *left][-2:] + [*right, "$", "$"][:2]
    far_left, near_left, near_right, far_right = (
        t.lower().translate(_STRIP_NON_LEXICAL) for t in tokens
    )
    patterns = [f"{near_left} _", f"{far_left} {near_left} _"] if left else []
    patterns += [f"_ {near_right} {far_right}"] if right else []
    return patterns and [*patterns, f"{near_left} _ {near_right}"]


def _anchor_word(token: str) -> str:
    match = _WORD_RE.search(token.lower())
    return match[0] if match else ""


def pattern_anchors(pattern: str) -> list[str]:
    """Reduce a pattern to its slot and the adjacent word, such as ``at _`` or ``_ after``."""
    tokens = pattern.split(" ")
    return [
        (
            f"{_anchor_word(tokens[index - 1])} _"
            if index
            else f"_ {_anchor_word(tokens[1])}"
        )
        for index, token in enumerate(tokens)
        if token == "_"
    ]


def slot_sides(is_anchor: Callable[[str], bool], token: str) -> int:
    """Return a bitmask of the sides on which a token anchors a pattern slot."""
    words = _WORD_RE.findall(token)
    if not words:
        return 0
    after = is_anchor(f"{_anchor_word(words[-1])} _")
    before = is_anchor(f"_ {_anchor_word(words[0])}")
    return _SLOT_AFTER * after | _SLOT_BEFORE * before


def find_slot_tokens(
    text: str, get_slot_sides: Callable[[str], int], is_wanted: Callable[[str], bool]
) -> Iterator[tuple[int, int, list[str]]]:
    """Yield ``(start, end, patterns)`` for tokens matching a pattern accepted by ``is_wanted``.

    Tokens may have any format, but must not overlap a seed or candidate.
    """
    side_masks = bytes(map(get_slot_sides, _TOKEN_RE.findall(text)))
    if not any(side_masks):
        return
    seeds = find_seed_spans(text)
    is_disjoint = _make_no_overlap_check([*seeds, *find_candidate_spans(text, seeds)])
    spans = [match.span() for match in _TOKEN_RE.finditer(text)]
    for index in compress(range(len(side_masks)), side_masks):
        for side, slot in ((_SLOT_AFTER, index + 1), (_SLOT_BEFORE, index - 1)):
            if (
                side_masks[index] & side
                and 0 <= slot < len(spans)
                and is_disjoint(*spans[slot])
            ):
                patterns = [
                    pattern
                    for pattern in extract_context_patterns(text, *spans[slot])
                    if pattern.startswith("_ ") == (side == _SLOT_BEFORE)
                    and is_wanted(pattern)
                ]
                if patterns:
                    yield *spans[slot], patterns


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, merging overlaps.

    Redacting a span can expose an adjacent seed, so the result is rescanned.
    """
    while spans:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_seed_spans(text)
    return text
