"""Parse claims from English sentences, extracting the measure, direction, amount and years independently.

Known country names must already be masked. Parsing does not depend on the overall word order of a sentence.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderlake.functions.columns import evaluate_once
from ladderlake.operators.mentions import MASK

UNKNOWN_COUNTRY_TOKEN = "¤"

# Terms that insights use for each factor, in the standard factor order.
_FACTOR_PATTERNS = (
    "income|money|wealth|gdp(?: per capita)?|economy",
    "social support|family",
    "health|(?:healthy )?life expectancy",
    "freedom",
    "generosity",
    "trust|corruption",
)
_ANY_FACTOR_PATTERN = "|".join(_FACTOR_PATTERNS)
# Keyword patterns that indicate a sentence's topic or how to interpret it.
CUE_PATTERNS = {
    "rank": r"rank\w*|places?|placed|positions?|spots?|number|no\.|(?-i:NTH)",
    "score": r"scor\w+|points?",
    "up": r"climb\w*|r[io]ses?|risen|gain\w*|jump\w*|improv\w+|gr[eo]w[ns]?|increas\w+|advanc\w+|soar\w*|leapt|up"
    r"|higher|better|above|ahead|more|beat|out(?:rank|scor|perform)\w+|overtook",
    "down": r"slid\w*|f[ae]ll(?:s|en)?|drop\w*|los[tes]s?|slip\w*|declin\w+|decreas\w+|s[ai]nks?|shr[ai]nks?|tumbl\w+"
    r"|plung\w+|down|lower|worse\w*|below|behind|less|fewer|trail\w*",
    "contrast": r"than|above|below|ahead|behind|beat|trail\w*|out(?:rank|scor|perform)\w+|overtook",
    "bound": r"(?:(?:more|less|fewer) than|at least|at most|over|under|above|below|top|bottom) (?=\d)|percent|\d+ ?%",
    "mean": r"averag\w+|mean",
    "steady": r"steady|stable|flat|unchanged|constant|(?:barely|hardly) (?:changed|moved)",
    "lead": r"led|leads?|topped|best|highest",
    "region": r"neighbou?rs|region\w*",
    "leaders": r"leading group|leaders|top ten|top group",
    "alike": r"alike|similar\w*",
    "narrowing": r"gap\b.*\b(?:narrow\w+|shr[ai]nks?|clos\w+)",
    "together": r"together|in step|in tandem",
    "link": r"go(?:es)? (?:together )?with|correlat\w+|linked|associated|tracks?",
    "explain": r"explain\w*",
    "negation": r"not|never|no longer|\w+n['’]t",
    "hedge": r"(?:about|around|roughly|nearly|almost|approximately|some) (?=\d)",
}
# Number words in ascending order, starting at one.
_CARDINALS = "one two three four five six seven eight nine ten eleven twelve".split()
_ORDINALS = "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth".split()
# Words that may be capitalized at the start of a sentence but are not names.
_SENTENCE_STARTER_PATTERN = (
    r"a|an|the|it|its|this|these|in|on|at|by|for|from|to|with|since|after|between|across|among|over|as|and|but|yet|both"
    r"|only|even|also|still|while|although|today|overall|watch|note|high|low|happiness|\w+ly"
)
_YEAR_PATTERN = (
    r"(?<![\d.#])(?<!\d,)(?<!rank )(?<!number )(?<!position )(?<!spot )(?<!place )\b((?:19|20)\d\d)\b"
    r"(?![.,]\d| (?:places?|positions?|spots?|ranks)\b)"
)
_NUMBER_PATTERN = r"(?<![\w.])-?(?:\d{1,3}(?:,\d{3})+(?!\d)|\d+)(?:\.\d+)?"
_CAUSE_PATTERN = rf"\b(?:mostly|mainly|largely|chiefly) (?:on|in|through|thanks to|due to|because of) (?:its )?({_ANY_FACTOR_PATTERN})\b"


def _pattern(regex: str) -> str:
    return 'r"' + regex.replace('"', r"\x22") + '"'


def _whole_word_pattern(regex: str) -> str:
    return rf"\b(?:{regex})(?![a-z])"


def _replace_all_sql(text_expr: str, *replacements: tuple[str, str]) -> str:
    for regex, replacement in replacements:
        text_expr = f"regexp_replace({text_expr}, {_pattern(regex)}, '{replacement}')"
    return text_expr


def _match_factor_sql(text_expr: str) -> str:
    cases = " ".join(
        rf"WHEN {text_expr} RLIKE r'\b(?:{regex})\b' THEN {index}"
        for index, regex in enumerate(_FACTOR_PATTERNS)
    )
    return f"CASE {cases} END"


def _normalize_sentence_sql() -> str:
    """Build SQL that lowercases the masked sentence and replaces names not in the panel with `UNKNOWN_COUNTRY_TOKEN`.

    An unknown name is a run of capitalized words that are not keywords. An adjacent known name is treated as part of it.
    """
    keyword_pattern = "|".join(
        [
            _SENTENCE_STARTER_PATTERN,
            _ANY_FACTOR_PATTERN,
            *(CUE_PATTERNS[name] for name in ("rank", "score", "mean", "leaders")),
        ]
    )
    intro_pattern = r"(?<![\s\S])\p{L}+[,:] "
    capitalized_pattern = rf"(?<![\p{{L}}\p{{N}}])(?!(?i:{keyword_pattern})(?!\p{{L}})|{intro_pattern})\p{{Lu}}[\p{{L}}\p{{M}}]*+"
    separator_pattern = r"""[ "()\-]*+(?:(?:of|the|&) )*+"""
    token_pattern = f"[{MASK}{UNKNOWN_COUNTRY_TOKEN}]"
    full_name_pattern = f"(?:{MASK}{separator_pattern})?{UNKNOWN_COUNTRY_TOKEN}(?:{separator_pattern}{token_pattern})*+"
    replacements = (
        (r"[\s ]+", " "),
        (capitalized_pattern, UNKNOWN_COUNTRY_TOKEN),
        (full_name_pattern, UNKNOWN_COUNTRY_TOKEN),
    )
    return f"lower({_replace_all_sql('trim(masked)', *replacements)})"


def parse_claims(sentences: DataFrame) -> DataFrame:
    """Parse each `masked` sentence into claim columns.

    Adds the matched `cues`; the number of countries mentioned (`n_named`) and how many are unknown (`n_unknown`); the
    `factor` discussed and the factor cited as the `cause`; the `claimed` amount and the `tolerance` implied by its
    wording; the `year` referenced; and the start and end years of a change (`since` and `until`).
    """
    unit_lookahead = "(?= (?:place|position|spot|rank|point))"
    number_replacements = [
        *(
            (rf"\b{word}\b(?! time)", f"{number}th")
            for number, word in enumerate(_ORDINALS, 1)
        ),
        *(
            (rf"\b{word}{unit_lookahead}", str(number))
            for number, word in enumerate(_CARDINALS, 1)
        ),
    ]
    remainder_expr = _replace_all_sql(
        "plain",
        (_YEAR_PATTERN, "YEAR"),
        (_CAUSE_PATTERN, ""),
        *number_replacements,
        (r"(?<=\d)(?:st|nd|rd|th)\b|#", " NTH "),
    )
    cue_exprs = ", ".join(
        f"IF(rest RLIKE {_pattern(_whole_word_pattern(regex))}, '{name}', NULL)"
        for name, regex in CUE_PATTERNS.items()
    )
    years_expr = (
        f"CAST(regexp_extract_all(plain, {_pattern(_YEAR_PATTERN)}) AS array<int>)"
    )
    has_start_year = r"rest RLIKE r'\b(?:since|after|from|than in) YEAR'"
    has_year_comparison = (
        r"rest RLIKE r'YEAR.*\b(?:than|compared|against|versus)\b.*YEAR'"
    )
    decimal_places = r"length(regexp_extract(amount, r'\.(\d+)'))"
    return (
        sentences.withColumn("plain", evaluate_once(expr(_normalize_sentence_sql())))
        .select(
            "*",
            evaluate_once(expr(remainder_expr), expr(years_expr)).alias(
                "rest", "years"
            ),
        )
        .selectExpr(
            "*",
            f"regexp_substr(rest, {_pattern(_NUMBER_PATTERN)}) AS amount",
            f"array_compact(array({cue_exprs})) AS cues",
        )
        .selectExpr(
            *sentences.columns,
            "cues",
            f"regexp_count(plain, '[{MASK}{UNKNOWN_COUNTRY_TOKEN}]') AS n_named",
            f"regexp_count(plain, '{UNKNOWN_COUNTRY_TOKEN}') AS n_unknown",
            f"{_match_factor_sql('rest')} AS factor",
            f"{_match_factor_sql(f'regexp_extract(plain, {_pattern(_CAUSE_PATTERN)})')} AS cause",
            "DOUBLE(replace(amount, ',')) AS claimed",
            f"pow(10, -{decimal_places}) / 2 + IF(array_contains(cues, 'hedge'), abs(claimed) / 10, 1e-9) AS tolerance",
            "get(years, 0) AS year",
            f"""CASE WHEN {has_year_comparison} THEN years[1] WHEN size(years) > 1 OR {has_start_year} THEN array_min(years)
                     WHEN rest NOT RLIKE '(by|until) YEAR' THEN get(years, 0) - 1 END AS since""",
            f"""CASE WHEN {has_year_comparison} THEN years[0]
                     WHEN size(years) > 1 OR NOT {has_start_year} THEN array_max(years) END AS until""",
        )
    )
