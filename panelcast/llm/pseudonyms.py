"""Format-preserving pseudonymization of PII with a secret key, implemented in Spark SQL.

Each value that passes its format's validation is encoded as a mixed-radix digit array and permuted
with a Feistel network. Check digits are then recomputed, so pseudonyms are valid in the original
format. The mapping is deterministic across documents without a lookup table or shuffle,
collision-free, and reversible with the key.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.functions.sql import literal, literal_array
from panelcast.llm.alphabets import ASCII_ALPHABETS, all_alphabets
from panelcast.llm.formulas import interleave, let, prefix_scan
from panelcast.operators.relational import extend, project

FEISTEL_STEPS = 10

# Supported IBAN country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    27: "FR GR IT",
    28: "HU PL",
}

# Country calling codes (a prefix-free set), followed by the codes whose national numbers have fewer
# than the usual ten digits, keyed by national number length.
COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d"
SHORTER_PHONE_NUMBERS = {
    8: "45 47 65 852",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 84 351 353 358 380 420 421 966 971 972",
}

MONTHS = """January February March April May June July August September October November
    December""".split()
DATE_LAYOUTS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy", "M/d/yyyy", "d.M.yyyy"),
    *("d MMMM yyyy", "MMMM d, yyyy", "d MMM yyyy", "MMM d, yyyy"),
)
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MMMM": "|".join(MONTHS),
    "MMM": "|".join(month[:3] for month in MONTHS),
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
}

# Dates are permuted within the years 1900 to 2099, which span exactly 17 * 4,297 days.
_FIRST_DAY = "DATE'1900-01-01'"
_LAST_DAY = "DATE'2099-12-31'"
_DAY_RADICES = (17, 4_297)


@dataclass(frozen=True)
class Feistel:
    """A keyed Feistel permutation of digit arrays. Set ``inverse`` to reverse it."""

    key: str
    inverse: bool = False

    def digits(self, digits: str, radices: str, tweak: str) -> str:
        """Build SQL that permutes the array ``digits``. Each ``tweak`` selects its own permutation.

        The two halves are the even and odd positions. Each round shifts the digits of one half,
        modulo their radices, by a keyed SHA-256 of the other half, which makes it invertible.
        """
        key_digest = hashlib.sha256(self.key.encode()).hexdigest()
        other_half = "filter(state, (digit, place) -> place % 2 != step % 2)"
        seed = f"sha2(concat_ws(':', '{key_digest}', {tweak}, step, string({other_half})), 256)"
        shift = "bigint(conv(left(sha2(seed || place, 256), 15), 16, 10))"
        shifted = (
            f"int(pmod(digit {'-' if self.inverse else '+'} {shift}, radix[place]))"
        )
        round_expr = f"transform(state, (digit, place) -> if(place % 2 = step % 2, {shifted}, digit))"
        rounds = (
            f"sequence({FEISTEL_STEPS}, 1)"
            if self.inverse
            else f"sequence(1, {FEISTEL_STEPS})"
        )
        initial_state = f"CAST({digits} AS array<int>)"
        network = f"aggregate({rounds}, {initial_state}, (state, step) -> {let('seed', seed, round_expr)})"
        return let("radix", radices, network)

    def symbols(
        self, value: str, tweak: str, alphabets: Sequence[range] = ASCII_ALPHABETS
    ) -> str:
        """Build SQL that permutes the letters and digits of ``value``, each within its alphabet.

        Characters outside ``alphabets`` are preserved. Evaluates to null if nothing is permutable.
        """
        alphabet_spec = ", ".join(
            f"{alphabet.start}:{len(alphabet)}" for alphabet in alphabets
        )
        ranges = (
            f"map_entries(CAST(str_to_map('{alphabet_spec}', ', ') AS map<int, int>))"
        )
        in_range = (
            "alphabet -> code >= alphabet.key AND code < alphabet.key + alphabet.value"
        )
        char_range = f"coalesce(get(filter({ranges}, {in_range}), 0), named_struct('key', code, 'value', 1))"
        permuted = self.digits(
            "zip_with(codes, owns, (code, own) -> code - own.key)",
            "owns.value",
            f"{tweak} || size(codes)",
        )
        character = "decode(unhex(lpad(hex(own.key + number), 8, '0')), 'UTF-32')"
        decoded = f"zip_with(owns, {permuted}, (own, number) -> {character})"
        symbol_pattern = literal(r"[0-9\p{L}]")
        rewritten = interleave(f"split(part, {symbol_pattern})", decoded)
        result = f"if(array_max(owns.value) > 1, {rewritten}, NULL)"
        code_points = f"transform(regexp_extract_all(part, {symbol_pattern}, 0), symbol -> ascii(symbol))"
        char_ranges = f"transform(codes, code -> {char_range})"
        return let(
            "part", value, let("codes", code_points, let("owns", char_ranges, result))
        )


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``pseudonym`` builds a SQL expression over ``value``, null if it is invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Feistel], str]


def _pseudonymize_email(feistel: Feistel) -> str:
    """Pseudonymize the local part of an email address, preserving the domain."""
    domain = "substring_index(value, '@', -1)"
    local_part = feistel.symbols(
        "substring_index(value, '@', 1)", f"lower({domain})", all_alphabets()
    )
    return f"{local_part} || '@' || {domain}"


def _pseudonymize_iban(feistel: Feistel) -> str:
    """Pseudonymize an IBAN, preserving the country code and recomputing the mod-97 check digits."""

    def compute_check_digits(account: str) -> str:
        symbols = (
            f"regexp_extract_all({account} || left(value, 2) || '00', '[0-9A-Z]', 0)"
        )
        step = "(rest * if(symbol <= '9', 10, 100) + int(conv(symbol, 36, 10))) % 97"
        return f"format_string('%02d', 98 - aggregate({symbols}, 0, (rest, symbol) -> {step}))"

    account = feistel.symbols("substr(value, 5)", "'iban' || left(value, 2)")
    pseudonym = let(
        "account",
        account,
        f"left(value, 2) || {compute_check_digits('account')} || account",
    )
    return f"if(substr(value, 3, 2) = {compute_check_digits('substr(value, 5)')}, {pseudonym}, NULL)"


def _pseudonymize_card(feistel: Feistel) -> str:
    """Pseudonymize a card number, preserving the two-digit network prefix and Luhn validity.

    Every fourth digit is adjusted to preserve its group's Luhn sum. An overlapping candidate, as in
    '4000 4111 1111 1111 1111', therefore cannot become valid, which keeps the round trip exact.
    """

    def compute_luhn_sum(digits: str, parity: str) -> str:
        terms = f"transform({digits}, (d, k) -> if(k % 2 = {parity}, 2 * d - if(d > 4, 9, 0), d))"
        return f"aggregate({terms}, 0, (so_far, term) -> so_far + term)"

    is_permutable = "i > 1 AND i % 4 < 3"
    permuted = feistel.digits(
        f"filter(body, (d, i) -> {is_permutable})", "array_repeat(10, 19)", "'card'"
    )
    merged = let(
        "free",
        permuted,
        f"transform(body, (d, i) -> if({is_permutable}, free[i - 2 - i div 4], d))",
    )
    old_sum, new_sum = (
        compute_luhn_sum(f"slice({digits}, i - 2, 3)", "0")
        for digits in ("body", "drawn")
    )
    adjusted = f"transform(drawn, (n, i) -> if(i % 4 = 3, pmod(n + {old_sum} - {new_sum}, 10), n))"
    with_check_digit = (
        f"array_append(new, pmod(-{compute_luhn_sum('new', 'size(old) % 2')}, 10))"
    )
    digits = let("new", let("drawn", merged, adjusted), with_check_digit)
    pseudonym = let("body", "slice(old, 1, size(old) - 1)", digits)
    formatted = interleave("split(value, '[0-9]')", pseudonym)
    old_digits = "CAST(regexp_extract_all(value, '[0-9]', 0) AS array<int>)"
    return let(
        "old",
        old_digits,
        f"if({compute_luhn_sum('old', 'size(old) % 2')} % 10 = 0, {formatted}, NULL)",
    )


def _pseudonymize_ssn(feistel: Feistel) -> str:
    """Pseudonymize a valid SSN: area 1 to 899 excluding 666, with a nonzero group and serial."""
    permuted = feistel.digits(
        "array(old[0] - if(old[0] > 666, 2, 1), old[1] - 1, old[2] - 1)",
        "array(898, 99, 9999)",
        "'ssn'",
    )
    fields = "new[0] + if(new[0] > 664, 2, 1), new[1] + 1, new[2] + 1"
    pseudonym = let("new", permuted, f"format_string('%03d-%02d-%04d', {fields})")
    is_valid = "array_min(old) > 0 AND old[0] < 900 AND old[0] != 666"
    return let(
        "old",
        "CAST(split(value, '-') AS array<int>)",
        f"if({is_valid}, {pseudonym}, NULL)",
    )


def _pseudonymize_phone(feistel: Feistel) -> str:
    """Pseudonymize only the national number, so it matches with or without a country code."""
    prefix_pattern = literal(rf"\A\+(?:{COUNTRY_CODE}){_TRUNK_PREFIX}")
    national = feistel.symbols("substr(value, length(prefix) + 1)", "'phone'")
    return let(
        "prefix", f"regexp_extract(value, {prefix_pattern}, 0)", f"prefix || {national}"
    )


def _international_phone_pattern() -> str:
    """Build a regex that stops after the digit group completing the country's number length."""
    codes_by_length = {
        length: codes.replace(" ", "|")
        for length, codes in SHORTER_PHONE_NUMBERS.items()
    }
    codes_by_length[10] = f"(?!{'|'.join(codes_by_length.values())})(?>{COUNTRY_CODE})"
    patterns = (
        rf"(?:{codes}){_TRUNK_PREFIX}(?:[ ()-]{{0,2}}\d){{6,{length}}}"
        for length, codes in codes_by_length.items()
    )
    return rf"\+(?:{'|'.join(patterns)})\d{{0,4}}"


def _pseudonymize_ip_address(feistel: Feistel) -> str:
    """Pseudonymize IPv4 octets (at most 255, no leading zeros), preserving their digit counts."""
    lower_bound = "CASE WHEN octet < 10 THEN 0 WHEN octet < 100 THEN 10 ELSE 100 END"
    radix = "CASE WHEN octet < 10 THEN 10 WHEN octet < 100 THEN 90 ELSE 156 END"
    permuted = feistel.digits(
        f"transform(old, octet -> octet - {lower_bound})",
        f"transform(old, octet -> {radix})",
        "'ip'",
    )
    pseudonym = f"array_join(zip_with(old, {permuted}, (octet, new) -> {lower_bound} + new), '.')"
    is_valid = "array_max(old) < 256 AND array_join(old, '.') = value"
    octets = "CAST(split(value, '[.]') AS array<int>)"
    return let("old", octets, f"if({is_valid}, {pseudonym}, NULL)")


def _date_pattern(layout: str) -> str:
    parts = re.findall("y+|M+|d+|.", layout)
    return "".join(f"(?:{_DATE_FIELDS.get(part) or re.escape(part)})" for part in parts)


def _pseudonymize_date(feistel: Feistel) -> str:
    """Pseudonymize a date consistently across ``DATE_LAYOUTS``, preserving its input layout."""
    layout_cases = " ".join(
        f"WHEN value RLIKE {literal(f'^{_date_pattern(layout)}$')} THEN '{layout}'"
        for layout in DATE_LAYOUTS
    )
    fields = """map_from_arrays(
        regexp_extract_all(layout, '([yMd])+'), regexp_extract_all(value, '[0-9A-Za-z]+', 0))"""
    month_from_name = f"array_position({literal_array(month[:3] for month in MONTHS)}, left(field.M, 3))"
    month = f"coalesce(try_cast(field.M AS int), {month_from_name})"
    parsed = let(
        "field", fields, f"try_cast(concat_ws('-', field.y, {month}, field.d) AS date)"
    )
    (high_radix, low_radix), day_offset = _DAY_RADICES, f"datediff(day, {_FIRST_DAY})"
    digits = f"array({day_offset} div {low_radix}, {day_offset} % {low_radix})"
    formatted = (
        f"date_format(date_add({_FIRST_DAY}, new[0] * {low_radix} + new[1]), layout)"
    )
    permuted = let(
        "new",
        feistel.digits(digits, f"array({high_radix}, {low_radix})", "'date'"),
        formatted,
    )
    pseudonym = let(
        "day",
        parsed,
        f"if(day >= {_FIRST_DAY} AND day <= {_LAST_DAY}, {permuted}, NULL)",
    )
    return let("layout", f"CASE {layout_cases} END", pseudonym)


# Optional trunk prefix after a country code, such as '(0)'.
_TRUNK_PREFIX = r"(?: ?\(\d\))?+"
# Scripts written without spaces. An email local part cannot mix these with other letters.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3000-\u9FFF"
_LOCAL_PART_PATTERN = "|".join(
    rf"[\d._%+\-[\p{{L}}\p{{M}}&&[{negation}{_UNSPACED_SCRIPT_RANGES}]]]{{1,64}}+"
    for negation in ("^", "")
)
_DOMAIN_PATTERN = rf"[\p{{L}}\d-]++(?:\.(?:[\d\-[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]++|\p{{L}}++)){{1,8}}"

# Supported PII formats. If several match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email", f"(?:{_LOCAL_PART_PATTERN})@{_DOMAIN_PATTERN}", _pseudonymize_email
    ),
    PiiFormat(
        "iban",
        "|".join(
            rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
            for length, countries in IBAN_COUNTRIES.items()
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        # Don't treat a year before a full card number as its first group, even if Luhn passes.
        r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        r"|(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|"
        + _international_phone_pattern(),
        _pseudonymize_phone,
    ),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat("date", "|".join(map(_date_pattern, DATE_LAYOUTS)), _pseudonymize_date),
)
PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))

# A match cannot be part of a longer word or dotted number, but a time of day may follow it. The
# pattern is zero-width, so it finds overlapping matches, including those inside invalid candidates.
# As a cheap prefilter, it first requires a digit or '@' in or right after the first word.
_PII_START_PATTERN = literal(
    r"(?<![A-Za-z\d])(?=[^\s\d@]{0,64}+ ?[\d@])(?<!\d\.)"
    rf"(?=({'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?:(?=T\d)|(?![A-Za-z\d]|\.\d)))"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace each valid ``PII_FORMATS`` match with a pseudonym derived from the secret ``key``.

    Returns one row per input row with ``doc_id``, the new ``text``, and an ``n_<kind>`` count for
    each of ``PII_KINDS``. Matches that fail validation are left unchanged, as are null and empty
    texts. If valid matches overlap, the first is replaced. Duplicate rows and rows with a null id
    are processed normally, and texts are never truncated. Other columns are ignored, and empty
    input returns no rows.

    The query plan contains a digest of the key, so protect event logs like the key itself.
    """
    return _replace_pii(docs, Feistel(key))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize`, returning the same schema.

    Date values are always restored, but their layout may change if the pseudonym's is ambiguous:
    '3/5/1980' is restored as '03/05/1980' via '12/25/2001', and 'Mar' as 'March' via 'May'.
    """
    return _replace_pii(docs, Feistel(key, inverse=True))


def _replace_pii(docs: DataFrame, feistel: Feistel) -> DataFrame:
    if not feistel.key:
        raise ValueError("Pseudonyms need a key")
    texts_df = project(docs, [], doc_id="bigint(doc_id)", text="string(text)")
    # Prefilter on a digit or '@', which is much cheaper than running the full pattern.
    matches = _drop_overlapping_matches(_find_valid_matches(feistel))
    matches_df = extend(texts_df, found=f"if(text RLIKE '[0-9@]', {matches}, array())")
    counts = {
        f"n_{kind}": f"bigint(size(filter(found, one -> one.kind = '{kind}')))"
        for kind in PII_KINDS
    }
    gaps = """zip_with(array_prepend(found.end, 0), array_append(found.start, length(bytes)),
        (first, end) -> string(substr(bytes, first + 1, end - first)))"""
    rewritten = let(
        "bytes", "binary(make_valid_utf8(text))", interleave(gaps, "found.pseudonym")
    )
    return project(
        matches_df, ["doc_id"], text=f"if(size(found) = 0, text, {rewritten})", **counts
    )


def _find_valid_matches(feistel: Feistel) -> str:
    """Build SQL listing the valid matches in ``text`` with their byte offsets and pseudonyms."""
    offset_fields = "'start', ends[i] - 1, 'end', ends[i] - 1 + octet_length(value)"
    cases = " ".join(
        f"WHEN value RLIKE {literal(f'^(?:{fmt.pattern})$')} THEN"
        f" named_struct({offset_fields}, 'kind', '{fmt.kind}', 'pseudonym', {fmt.pseudonym(feistel)})"
        for fmt in PII_FORMATS
    )
    # Prepend a space so that every match, even one at offset 0, has a split segment before it.
    segment_lengths = f"transform(split(' ' || text, {_PII_START_PATTERN}), piece -> octet_length(piece))"
    candidates = f"transform(regexp_extract_all(text, {_PII_START_PATTERN}), (value, i) -> CASE {cases} END)"
    valid_matches = f"filter({candidates}, one -> one.pseudonym IS NOT NULL)"
    return let("ends", prefix_scan(segment_lengths, "own + earlier"), valid_matches)


def _drop_overlapping_matches(matches: str) -> str:
    """Build SQL that greedily selects non-overlapping ``matches`` from left to right.

    Only groups of overlapping matches need a sequential scan, so many matches are cheap to handle.
    """
    is_group_start = "i = 0 OR one.start >= reach[i - 1]"
    start_indices = f"filter(transform(valid, (one, i) -> if({is_group_start}, i, -1)), i -> i >= 0)"
    group_tail = (
        "slice(valid, head + 2, coalesce(get(heads, k + 1), size(valid)) - head - 1)"
    )
    step = "if(one.start < element_at(taken, -1).end, taken, array_append(taken, one))"
    group_matches = (
        f"aggregate({group_tail}, slice(valid, head + 1, 1), (taken, one) -> {step})"
    )
    group_starts = let(
        "reach", prefix_scan("valid.end", "greatest(own, earlier)"), start_indices
    )
    selected = let(
        "heads",
        group_starts,
        f"flatten(transform(heads, (head, k) -> {group_matches}))",
    )
    return let("valid", matches, selected)
