"""Business vocabulary and thresholds, as plain data.

Values that must match the chain's own reports (marker words, keyword rules, label texts) are
spelled out here once, in natural order; every operator takes them as arguments so that a
caller can override them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Variant markers appended to sold names; removed (ignoring case) to find the base product.
VARIANT_MARKERS = ("(шарики не включены)", "(без шариков)", "(no balls)")

# Write-off phrases: lines that record waste rather than a sale.
WRITE_OFF_PHRASES = ("списание", "у меня нет тапиоки")

# Free options rung up at price 0 (exact lower-case names).
FREE_OPTIONS = (
    "без соуса",
    "без топпинга",
    "без шариков",
    "кетчуп 30гр",
    "менее сладкий",
    "со льдом",
    "соус кетчуп",
    "соус сырный",
    "соус сырный 30гр",
    "стандартный",
    "теплый",
    "холодный меньше льда",
)

# Ordered keyword rules for names the hierarchy lacks: (category, subcategory, substrings).
# First match wins; 'ти' precedes 'моти' on purpose, so an unmapped mochi counts as a drink.
KEYWORD_RULES = (
    ("Toppings & Modifiers", "Add-ons",
     ("тапиок", "джус болл", "топпинг", "пенк", "желе", "сироп", "молоко", "кусочк", "добавк")),
    ("Drink", "Other Drinks",
     ("чай", "ти", "лимонад", "коктейль", "кофе", "латте", "раф", "капучино", "бамбл",
      "фраппучино", "мокка", "американо")),
    ("Food", "Snacks", ("блинчик", "корн дог", "корн-дог", "сосис", "сыр", "сендвич")),
    ("Dessert", "Sweets", ("моти", "печень", "чизкейк", "торт", "макарон")),
)
FALLBACK_CATEGORY = ("Other", "Miscellaneous")

# The basket study uses a shorter keyword list: these words are not in it.
BASKET_RULES_OMIT = ("добавк", "сендвич", "макарон")

ONLINE_KEYWORD = "онлайн"
NON_FISCAL = "Non-Fiscal"
UNKNOWN_PREFIX = "UNKNOWN_"
CHANNELS = ("card", "cash", "online", "other")
TOPPINGS_CATEGORY = "Toppings & Modifiers"
UNCATEGORISED = "Uncategorised"


def basket_rules():
    """KEYWORD_RULES without the words the basket study does not use."""
    return tuple(
        (cat, sub, tuple(w for w in words if w not in BASKET_RULES_OMIT))
        for cat, sub, words in KEYWORD_RULES
    )


@dataclass(frozen=True)
class TrendThresholds:
    """Trend labels for a current value against the prior week and the weekly baseline."""

    min_revenue: float = 1000.0
    breakout: float = 0.05
    rebound: float = 0.05
    under: float = -0.05
    action: float = -0.10
    normalizing: float = 0.03
    core: float = 0.05


@dataclass(frozen=True)
class WeeklySignalThresholds:
    promote_min_revenue: float = 5000.0
    promote_min_growth: float = 0.10
    demote_growth: float = -0.15
    demote_revenue: float = 3000.0
    cut_revenue: float = 2000.0
    cut_growth: float = -0.15
    cut_categories: tuple = ("Drink", "Dessert", "Food")


@dataclass(frozen=True)
class MonthlySignalThresholds:
    promote_min_revenue: float = 5000.0
    promote_rel: float = 0.5
    demote_rel: float = 0.5
    demote_mom: float = -0.25
    cut_max_revenue: float = 1500.0
    cut_mom: float = -0.30


@dataclass(frozen=True)
class AnomalyThresholds:
    low_sales_pct: float = 0.5
    low_sales_min_revenue: float = 500.0
    cash_drop: float = 0.30
    cash_min_revenue: float = 500.0
    cash_min_baseline: float = 0.10
    cash_high_alert: float = 0.30
    cash_default_ratio: float = 0.20
    cash_types: tuple = ("Cash",)
    gap_minutes: int = 60
    stockout_keyword: str = "тапиок"
    stockout_negation: str = "не тапиок"
    stockout_min_revenue: float = 1000.0
    modifier_keyword: str = "Порция тапиоки"


@dataclass(frozen=True)
class PlanningSettings:
    keyword: str = "тапиок"
    days: int = 90
    grams_per_portion: int = 50
    slots: tuple = ("9:30 AM", "2:00 PM", "6:00 PM")
    day_types: tuple = ("Weekday", "Weekend")
    standards: tuple = ("avg", "p75", "p90", "p95", "max")
    severity: tuple = field(default=((30.0, "high"), (15.0, "med"), (0.0, "low")))
