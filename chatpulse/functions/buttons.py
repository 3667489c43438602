"""Game controller mappings from sentiments to buttons and from buttons to keyboard keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatpulse.functions.draws import DEFAULT_SEED, auditable_draw, pick_element

# Allowed buttons per sentiment. Any other label, including null, allows all buttons.
BUTTONS_BY_SENTIMENT = {
    "positive": ("up", "right", "A"),
    "negative": ("down", "left", "B"),
}
ALL_BUTTONS = tuple(
    button for buttons in BUTTONS_BY_SENTIMENT.values() for button in buttons
)
OTHER_SENTIMENT = "other"
BUTTON_SETS = {**BUTTONS_BY_SENTIMENT, OTHER_SENTIMENT: ALL_BUTTONS}

# The keyboard key bound to each button in the game emulator.
KEY_BY_BUTTON = {
    "up": "up",
    "down": "down",
    "left": "left",
    "right": "right",
    "A": "x",
    "B": "z",
}


def button_set(sentiment: Column) -> Column:
    """Return the ``BUTTON_SETS`` key for a sentiment. Matching is case-sensitive."""
    return F.when(sentiment.isin(*BUTTONS_BY_SENTIMENT), sentiment).otherwise(
        OTHER_SENTIMENT
    )


def allowed_buttons(sentiment: Column) -> Column:
    """Return the array of buttons allowed for a sentiment."""
    button_sets = _literal_map(
        (name, list(buttons)) for name, buttons in BUTTON_SETS.items()
    )
    return button_sets[button_set(sentiment)]


def draw_button(
    sentiment: Column, *key_cols: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Sample an allowed button uniformly. Deterministic for a given seed and row key."""
    return pick_element(
        allowed_buttons(sentiment), auditable_draw(seed, "button", *key_cols)
    )


def pressed_key(button: Column) -> Column:
    """Return the keyboard key for a button, or null if there is no exact match."""
    return F.try_element_at(_literal_map(KEY_BY_BUTTON.items()), button)


def _literal_map(entries: Iterable[tuple]) -> Column:
    return F.create_map(*(F.lit(part) for entry in entries for part in entry))
