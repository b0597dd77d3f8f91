"""Column expressions for parsing and normalising ids, names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.functions.casts import blank_to_null
from coplay.functions.expressions import ColumnOrName, column

BOT_PREFIX = "dummy"

# User-agent regex for each device class. The first match wins.
DEVICE_PATTERNS = {
    "iPad/iPhone": "iP[ad|hone]",
    "Windows": "Windows",
    "Android": "Android",
    "Mac": "Macintosh",
    "Linux": "X11|Linux",
}


def is_bot(player_id: ColumnOrName) -> Column:
    """Check whether a player id belongs to one of the platform's bots."""
    return column(player_id).startswith(BOT_PREFIX)


def url_tail(url: ColumnOrName) -> Column:
    """Extract the text after a URL's last slash. In a personal game link, this is the player id."""
    return blank_to_null(F.substring_index(url, "/", -1))


def split_name(name: ColumnOrName) -> tuple[Column, Column]:
    """Split ``"Last, First"`` into last name and first name columns."""
    parts = F.split(name, ",")
    return blank_to_null(F.trim(F.get(parts, 0))), blank_to_null(
        F.trim(F.get(parts, 1))
    )


def clean_id(text: ColumnOrName) -> Column:
    """Normalise a spreadsheet-exported id: ``1234.0`` becomes ``1234``; ``nan`` and empty ids become null."""
    stripped = F.regexp_replace(text, r"\.0\z", "")
    return F.when(~stripped.isin("", "nan"), stripped)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters, so ``mary-jane`` becomes ``Mary-Jane``."""

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def device_class(user_agent: ColumnOrName) -> Column:
    """Map a browser user agent to a device class, defaulting to ``Other``."""
    user_agent_col = column(user_agent)
    matches = [
        F.when(user_agent_col.rlike(pattern), name)
        for name, pattern in DEVICE_PATTERNS.items()
    ]
    return F.coalesce(*matches, F.lit("Other"))


def country_of(panel_id: ColumnOrName) -> Column:
    """Derive the country code from a panel id. US ids have no code, so ``US`` is the default."""
    panel_id_col = column(panel_id)
    non_us_country = F.when(panel_id_col.contains("_MA_"), "MA").when(
        panel_id_col.contains("_PH_"), "PH"
    )
    return non_us_country.when(panel_id_col.isNotNull(), "US")


def currency_for_country(country: ColumnOrName) -> Column:
    """Return the payout currency for a country code."""
    return F.when(column(country).isin("US", "MA"), "USD").otherwise("PHP")
