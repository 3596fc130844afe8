"""Replace PII and credentials with keyed, format-preserving pseudonyms.

Each candidate is validated, ranked among the valid values of its format, and mapped to another rank by a Feistel
permutation. A pseudonym is therefore valid and never equals the original, distinct values stay distinct, and equal
values get the same pseudonym in every document, regardless of punctuation. No lookup table or shuffle is needed.
Names and postal addresses are not detected, and anyone with the key can reverse the replacement.
"""

from __future__ import annotations

import calendar
import ipaddress
import math
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from paystrata.llm.arrays import as_text, iter_chunks
from paystrata.llm.feistel import FeistelPermutation
from paystrata.llm.frames import text_column, make_temp_column_names

MIN_KEY_BYTES = 16

_OPENS = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_CLOSES = r"(?![0-9A-Za-z]|[.-][0-9])"
# Uncased scripts often omit spaces, so a mailbox cannot mix cased and uncased letters or it would match preceding text.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}\p{M}"
_UNCASED = r"\p{Lo}\p{Lm}\p{M}"
_OTHERS = r"\p{N}_.%+\-"
# Regex for each kind of PII. At a given position, patterns are tried in this order.
_PATTERNS = {
    "email": rf"""(?:(?<![{_CASED}{_OTHERS}])[{_CASED}{_OTHERS}]++ | (?<![{_UNCASED}{_OTHERS}])[{_UNCASED}{_OTHERS}]++)
        @(?:[{_CASED}{_UNCASED}\p{{N}}-]++\.)+(?:[{_CASED}]{{2,}}|[{_UNCASED}]{{2,}})""",
    # Colons also occur in prose, so an unquoted value after one must contain a digit or exceed 64 characters.
    "secret": rf"""(?i:password|passwd|secret|token|api[_-]?key)["']?[ ]?
        (?: [=:][ ]?(?: "(?P<value>[^"]{{6,}}+)(?=") | '(?P<value>[^']{{6,}}+)(?=') )
          | (?: =[ ]?["']? | :[ ]?["'] | :[ ]?(?=[^\s0-9]{{0,64}}+\S) )(?P<value>[!#-&(-+\--:=?-~{_CASED}]{{6,}}) )
        | (?<![0-9A-Za-z])(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-)(?P<value>[0-9A-Za-z][0-9A-Za-z_-]{{15,}})""",
    "iban": rf"""{_OPENS}[A-Z]{{2}}[0-9]{{2}}
        (?: [0-9A-Z]{{11,30}} | (?:[ ][0-9A-Z]{{4}}){{2,7}}(?:[ ][0-9]{{1,3}})? ){_CLOSES}""",
    "card": rf"""{_OPENS}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}})
        {_CLOSES}""",
    "ssn": rf"{_OPENS}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_CLOSES}",
    "ip": rf"""{_OPENS}(?: (?:(?:0|[1-9][0-9]{{0,2}})\.){{3}}(?:0|[1-9][0-9]{{0,2}})
        | [23Ff][0-9A-Fa-f]{{3}}(?:::?[0-9A-Fa-f]{{1,4}}){{1,7}}(?:::)? )(?![0-9A-Za-z]|\.[0-9])""",
    "date": rf"""{_OPENS}(?:[0-9]{{4}}[-/][0-9]{{2}}[-/][0-9]{{2}}(?:(?=T[0-9])|{_CLOSES})
        | [0-9]{{1,2}}[./-][0-9]{{1,2}}[./-][0-9]{{4}}{_CLOSES})""",
    "phone": rf"""{_OPENS}(?:
        (?:\+1[ .-]?|1[.-])?(?P<north>(?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}})
        | \+(?:[17]|[2-689][0-9])(?P<national>(?:[ .-]?[0-9]){{7,12}})){_CLOSES}""",
}
KINDS = tuple(_PATTERNS)

_REGEX_BY_KIND = {
    kind: regex.compile(pattern, regex.VERBOSE) for kind, pattern in _PATTERNS.items()
}
_COMBINED_REGEX = regex.compile(
    "|".join(f"(?:{pattern})" for pattern in _PATTERNS.values()), regex.VERBOSE
)
# Every PII value contains one of these, so a much faster regex engine can prefilter to the few candidate lines.
_PREFILTER_PATTERN = r"[0-9@]|(?i:passw|secret|token|api[_-]?key|f[a-f]{3}:)|AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-"
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_YEARS = range(1900, 2100)
# Month and day are stored as (min, max) pairs. The leap day comes last because it is valid in fewer years.
_LEAP_DAY = (2, 29)
_MONTH_DAYS = {month: calendar.monthrange(2001, month)[1] for month in range(1, 13)}
_MONTH_DAY_PAIRS = [
    *(
        (month, day)
        for month, last_day in _MONTH_DAYS.items()
        for day in range(month, last_day + 1)
    ),
    _LEAP_DAY,
]
# Longer values are permuted in chunks to keep the cost linear in their length.
_CHUNK_DIGITS = 64
_SSN_AREAS = [area for area in range(1, 900) if area != 666]

# Maps (tweak, rank, domain size) to another rank in the same domain.
_PermuteFn = Callable[[str, int, int], int]


def pseudonymize(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text`` and add a count column (``n_email``, ``n_phone``, etc.) for each of ``KINDS``.

    Cards must pass the Luhn check and IBANs the mod-97 check; dates must be valid and within 1900 to 2099; IP addresses
    and social security numbers must be in range. Invalid candidates and all other text are preserved byte for byte.
    Dates keep their format: day-first, month-first or ambiguous. Email addresses may use any script, and both IPv4 and
    IPv6 are supported. Set ``reverse`` to restore text that was pseudonymized with the same key.

    All rows and other columns are preserved, and ids are ignored. Null or empty text is unchanged, with counts of 0.
    Texts are scanned and values are replaced in full, regardless of length.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes")
    count_cols = [f"n_{kind}" for kind in KINDS]

    def permute(tweak: str, rank: int, domain_size: int) -> int:
        return FeistelPermutation(key, tweak.encode(), domain_size).shifted(
            rank, -1 if reverse else 1
        )

    @arrow_udf(", ".join(["text string", *(f"{name} bigint" for name in count_cols)]))
    def replace_pii(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(
                _replace_all(chunk, permute), ["text", *count_cols]
            )
            for chunk in iter_chunks(texts)
        ]
        return pa.concat_arrays(results)

    (result_col,) = make_temp_column_names(docs, "result")
    replaced = docs.withColumn(
        result_col, replace_pii.asNondeterministic()(text_column(docs))
    )
    text = when(col("text").isNotNull(), col(result_col)["text"])
    return replaced.withColumns(
        {"text": text} | {name: col(result_col)[name] for name in count_cols}
    ).drop(result_col)


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a key that can only be computed from all the original texts. It changes whenever the corpus does."""
    sum_exprs = (
        f"sum(cast(conv(substr(digest, {1 + 8 * index}, 8), 16, 10) AS decimal(28)))"
        for index in range(8)
    )
    totals = (
        docs.selectExpr("sha2(string(text), 256) AS digest")
        .selectExpr(*sum_exprs)
        .first()
    )
    return b"".join((int(total or 0) % 2**32).to_bytes(4) for total in totals)


def _replace_all(
    texts: pa.LargeBinaryArray, move: _PermuteFn
) -> list[pa.Array | np.ndarray]:
    """Return the pseudonymized texts and replacement counts per kind. Invalid UTF-8 bytes are preserved."""
    lines_by_text = pc.split_pattern(texts, "\n")
    is_candidate = pc.match_substring_regex(lines_by_text.values, _PREFILTER_PATTERN)
    row_indices = lines_by_text.value_parent_indices().filter(is_candidate).to_pylist()
    counts = np.zeros((len(KINDS), len(texts)), np.int64)
    rewritten = []
    for row_index, line in zip(
        row_indices, lines_by_text.values.filter(is_candidate).to_pylist()
    ):
        line = line.decode(errors="surrogateescape")
        parts = []
        last_end = 0
        for kind, found, pseudonym in _find_replacements(line, move):
            counts[KINDS.index(kind), row_index] += 1
            parts += [line[last_end : found.start()], pseudonym]
            last_end = found.end()
        rewritten.append(
            "".join([*parts, line[last_end:]]).encode(errors="surrogateescape")
        )
    lines = pc.replace_with_mask(
        lines_by_text.values, is_candidate, pa.array(rewritten, pa.large_binary())
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(lines_by_text.offsets, lines),
        pa.scalar(b"\n", pa.large_binary()),
    )
    return [as_text(joined), *counts]


def _find_replacements(
    line: str, move: _PermuteFn
) -> Iterator[tuple[str, regex.Match, str]]:
    """Yield the kind, regex match and pseudonym of each valid PII value, from left to right."""
    position = 0
    while candidate := _COMBINED_REGEX.search(line, position):
        position = candidate.start() + 1
        for kind, pattern in _REGEX_BY_KIND.items():
            if (found := pattern.match(line, candidate.start())) and (
                pseudonym := _PSEUDONYMIZERS[kind](found, move)
            ):
                yield kind, found, pseudonym
                position = found.end()
                break


def _permute_digits(
    tweak: str, digits: Sequence[int], bases: Sequence[int], move: _PermuteFn
) -> list[int]:
    """Permute a mixed-radix number in chunks. Each chunk's permutation depends on all preceding chunks."""
    permuted: list[int] = []
    for chunk in batched(zip(digits, bases), _CHUNK_DIGITS):
        rank = 0
        for digit, base in chunk:
            rank = rank * base + digit
        new_rank = move(tweak, rank, math.prod(base for _, base in chunk))
        # Sort the two ranks so that the reverse permutation derives the same tweak.
        tweak = sha256(f"{tweak} {sorted((rank, new_rank))}".encode()).hexdigest()
        reversed_digits = []
        for _, base in reversed(chunk):
            new_rank, digit = divmod(new_rank, base)
            reversed_digits.append(digit)
        permuted += reversed(reversed_digits)
    return permuted


def _permute_within_alphabets(
    tweak: str, text: str, alphabets: Sequence[str], move: _PermuteFn
) -> str:
    """Map ``text`` to another string whose character at each position comes from that position's alphabet."""
    digits = _permute_digits(
        tweak, list(map(str.index, alphabets, text)), list(map(len, alphabets)), move
    )
    return "".join(alphabet[digit] for alphabet, digit in zip(alphabets, digits))


def _permute_characters(
    tweak: str, text: str, move: _PermuteFn, alphabets: Sequence[str] = _ALPHABETS
) -> str:
    """Apply ``_permute_within_alphabets`` using each character's own alphabet, preserving punctuation."""
    alphabet_by_char = {
        character: alphabet for alphabet in alphabets for character in alphabet
    }
    alphabet_by_char |= {
        character: _alphabet_for(character)
        for character in set(text) - alphabet_by_char.keys()
    }
    return _permute_within_alphabets(
        tweak, text, [alphabet_by_char[character] for character in text], move
    )


def _alphabet_for(character: str) -> str:
    """Return the same-class letters, marks or digits in the character's 128-code-point block (mostly one script)."""

    def classify(char: str) -> tuple[str, bool]:
        return unicodedata.category(char), char.upper() != char == _fold_case(
            char.upper()
        )

    block_start = ord(character) & ~127
    same_class = (
        char
        for char in map(chr, range(block_start, block_start + 128))
        if classify(char) == classify(character)
    )
    return (
        "".join(same_class)
        if unicodedata.category(character)[0] in "LMN"
        else character
    )


def _fold_case(character: str) -> str:
    """Lowercase a character only if the result is a single character that uppercases back to the original."""
    lower = character.lower()
    return lower if len(lower) == 1 and lower.upper() == character else character


def _strip_punctuation(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_punctuation(characters: str, template: str) -> str:
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character
        for character in template
    )


def _pseudonymize_email(found: regex.Match, move: _PermuteFn) -> str | None:
    """Pseudonymize an email address except for its top-level domain. Addresses sharing a domain still share one."""
    mailbox, domain = "".join(map(_fold_case, found[0])).split("@")
    host, _, tld = domain.rpartition(".")
    permuted = f"{_permute_characters('mailbox', mailbox, move)}@{_permute_characters('host', host, move)}.{tld}"
    case_restored = (
        new if old == _fold_case(old) else new.upper()
        for old, new in zip(found[0], permuted)
    )
    return "".join(case_restored) if _strip_punctuation(host) else None


def _pseudonymize_secret(found: regex.Match, move: _PermuteFn) -> str | None:
    """Pseudonymize a secret, preserving its key name or issuer prefix. Hexadecimal values remain hexadecimal."""
    value = found["value"]
    alphabets = [
        string.digits,
        *(part for letters in _ALPHABETS[1:] for part in (letters[:6], letters[6:])),
    ]
    return (
        found[0].removesuffix(value)
        + _permute_characters("secret", value, move, alphabets)
        if _strip_punctuation(value)
        else None
    )


def _pseudonymize_iban(found: regex.Match, move: _PermuteFn) -> str | None:
    def with_check_digits(country: str, account: str) -> str:
        remainder = (
            int(
                "".join(
                    str(int(character, 36)) for character in f"{account}{country}00"
                )
            )
            % 97
        )
        return f"{country}{98 - remainder:02d}{account}"

    iban = _strip_punctuation(found[0])
    if len(iban) < 15 or with_check_digits(iban[:2], iban[4:]) != iban:
        return None
    return _restore_punctuation(
        with_check_digits(
            iban[:2], _permute_characters(f"iban {iban[:2]}", iban[4:], move)
        ),
        found[0],
    )


def _pseudonymize_card(found: regex.Match, move: _PermuteFn) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""

    def with_check_digit(payload: str) -> str:
        total = sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(reversed(payload))
        )
        return f"{payload}{-total % 10}"

    card = _strip_punctuation(found[0])
    if card[0] not in "23456" or with_check_digit(card[:-1]) != card:
        return None
    return _restore_punctuation(
        with_check_digit(
            card[0] + _permute_characters(f"card {card[0]}", card[1:-1], move)
        ),
        found[0],
    )


def _pseudonymize_ssn(found: regex.Match, move: _PermuteFn) -> str | None:
    area, group, serial = map(int, found[0].split("-"))
    if area not in _SSN_AREAS or not group or not serial:
        return None
    digits = _permute_digits(
        "ssn",
        [_SSN_AREAS.index(area), group - 1, serial - 1],
        [len(_SSN_AREAS), 99, 9999],
        move,
    )
    return f"{_SSN_AREAS[digits[0]]:03d}-{digits[1] + 1:02d}-{digits[2] + 1:04d}"


def _pseudonymize_ip(found: regex.Match, move: _PermuteFn) -> str | None:
    if ":" in found[0]:
        return _pseudonymize_ipv6(found[0], move)
    octets = [int(octet) for octet in found[0].split(".")]
    return (
        ".".join(map(str, _permute_digits("ip", octets, [256] * 4, move)))
        if max(octets) < 256
        else None
    )


def _pseudonymize_ipv6(address: str, move: _PermuteFn) -> str | None:
    """Pseudonymize an IPv6 address, preserving its first digit (scope) and leading zeros, which short forms omit."""
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None
    alphabets = {
        index: (
            "abcdef"
            if address[index].isalpha()
            else string.digits[index == group.start() :]
        )
        for group in regex.finditer("[^0:][^:]*", address)
        for index in range(max(group.start(), 1), group.end())
    }
    significant_digits = "".join(address[index] for index in alphabets).lower()
    permuted = dict(
        zip(
            alphabets,
            _permute_within_alphabets(
                "ip 6", significant_digits, list(alphabets.values()), move
            ),
        )
    )
    return "".join(
        permuted.get(i, old).upper() if old.isupper() else permuted.get(i, old)
        for i, old in enumerate(address)
    )


def _pseudonymize_date(found: regex.Match, move: _PermuteFn) -> str | None:
    """Pseudonymize a date, permuting day and month as a pair.

    The pair keeps its relative order, its field widths and which fields could be a month. Day and month therefore
    need no disambiguation, and a date gets the same pseudonym in every format, whether read day-first or month-first.
    """

    def classify_pair(low: int, high: int) -> tuple[bool, ...]:
        return low < 10, high < 10, high <= 12, low == high

    def get_valid_years(pair: tuple[int, int]) -> list[int]:
        return [year for year in _YEARS if pair != _LEAP_DAY or calendar.isleap(year)]

    first, separator, second, second_separator, third = regex.split(
        r"([./-])", found[0]
    )
    is_year_first = len(first) == 4
    year, *pair_fields = (
        (first, second, third) if is_year_first else (third, first, second)
    )
    left, right = map(int, pair_fields)
    pair = min(left, right), max(left, right)
    is_valid = (
        pair in _MONTH_DAY_PAIRS
        and int(year) in get_valid_years(pair)
        and not (is_year_first and left > 12)
    )
    if separator != second_separator or not is_valid:
        return None
    same_class = [
        candidate
        for candidate in _MONTH_DAY_PAIRS
        if classify_pair(*candidate) == classify_pair(*pair)
    ]
    n_dates = (len(same_class) - 1) * len(_YEARS) + len(get_valid_years(same_class[-1]))
    new_rank = move(
        "date",
        same_class.index(pair) * len(_YEARS) + get_valid_years(pair).index(int(year)),
        n_dates,
    )
    pair = same_class[new_rank // len(_YEARS)]
    year = str(get_valid_years(pair)[new_rank % len(_YEARS)])
    parts = [
        str(new).zfill(len(old))
        for new, old in zip(sorted(pair, reverse=left > right), pair_fields)
    ]
    return separator.join([year, *parts] if is_year_first else [*parts, year])


def _pseudonymize_phone(found: regex.Match, move: _PermuteFn) -> str:
    """Pseudonymize a phone number except for its country code. Valid North American area codes and exchanges stay valid."""
    national = found["north"] or found["national"]
    prefix = found[0].removesuffix(national)
    digits = _strip_punctuation(national)
    is_north_american = len(digits) == 10 and _strip_punctuation(prefix) in ("", "1")
    alphabets = [
        (
            ("01" if digit in "01" else "23456789")
            if is_north_american and index in (0, 3)
            else string.digits
        )
        for index, digit in enumerate(digits)
    ]
    return prefix + _restore_punctuation(
        _permute_within_alphabets("phone", digits, alphabets, move), national
    )


_PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "secret": _pseudonymize_secret,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ssn": _pseudonymize_ssn,
    "ip": _pseudonymize_ip,
    "date": _pseudonymize_date,
    "phone": _pseudonymize_phone,
}
