"""Text cleaning and masking expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import COUNTRY_SPELLINGS, EMAIL_SENTINELS, PHONE_SENTINELS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spark's ``trim`` removes only spaces unless it is told more.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


# Unicode noncharacter used as an internal marker while title-casing; it is
# reserved for internal use and does not occur in interchanged text.
_WORD_MARK = "\ufdd0"


def title_case(c) -> Column:
    """Upper-case each letter that starts a word, lower-case every other letter.

    A word starts at the beginning of the text or after any character that is
    neither a letter, an accent mark nor a digit (white space, '-', '/', '.', ...), so
    ``ANN-MARIE o'neil`` gives ``Ann-Marie O'Neil``. Spark's ``initcap`` only
    starts words after a space, so a marker and a space are inserted after
    every other separator, ``initcap`` runs, and the insertions are removed.
    Every step is a code-generated string function.
    """
    spaced = F.regexp_replace(_col(c), r"([^\p{L}\p{M}\p{N} ])", "$1" + _WORD_MARK + " ")
    return F.regexp_replace(F.initcap(spaced), _WORD_MARK + " ", "")


def full_name(first, last) -> Column:
    """Trimmed first and last name joined by a space and title-cased; NULL parts count as empty."""
    joined = F.concat_ws(
        " ", F.coalesce(trim_ws(first), F.lit("")), F.coalesce(trim_ws(last), F.lit(""))
    )
    return title_case(trim_ws(joined))


def clean_email(c, sentinels=EMAIL_SENTINELS) -> Column:
    """Trim and lower-case an email; placeholder words become NULL."""
    v = F.lower(trim_ws(c))
    return F.when(~v.isin(*sentinels), v)


def clean_phone(c, sentinels=PHONE_SENTINELS) -> Column:
    """Trim a phone number; exact placeholder words become NULL."""
    v = trim_ws(c)
    return F.when(~v.isin(*sentinels), v)


def canonical_country(c, spellings=None) -> Column:
    """Trim, upper-case and map known spellings to one country code."""
    spellings = COUNTRY_SPELLINGS if spellings is None else spellings
    k = F.upper(trim_ws(c))
    lookup = F.create_map(*[F.lit(x) for kv in spellings.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, k), k)


def mask_email(c) -> Column:
    """Keep the first character of the local part, mask the rest: ``s***@x.org``."""
    return F.regexp_replace(_col(c), r"^([^@])[^@]*@", "$1***@")


def mask_phone(c) -> Column:
    """``****`` plus the last four digits when the text holds at least four digits."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 4, F.concat(F.lit("****"), F.right(digits, F.lit(4)))).otherwise(
        _col(c)
    )
