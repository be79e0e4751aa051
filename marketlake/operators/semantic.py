"""A small semantic model over the derived tables: business labels and relationships.

The model names five tables, labels ten facts and ten dimensions, and relates
the enriched order and line tables to the fact table by ``order_id``. It lets
analysts slice labelled facts by labelled dimensions (``slice_metrics``) and
answers the plain-English questions the analysts ask most, by matching them
to the question catalogue (``ask``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators import questions, reports

# Table aliases of the model and the derived table each one names.
TABLES = {
    "orders": "orders_enriched",
    "order_items": "order_items_enriched",
    "fact": "order_fact",
    "daily_metrics": "daily_sales_metrics",
    "product_metrics": "product_performance_metrics",
}

# Facts: (alias, column) -> business label.
FACTS = {
    ("fact", "price"): "Item price (BRL)",
    ("fact", "freight_value"): "Freight value (BRL)",
    ("fact", "total_item_value"): "Total item value (BRL)",
    ("fact", "delivery_delay_days"): "Delivery delay (days)",
    ("fact", "review_score"): "Review score (1-5)",
    ("daily_metrics", "total_revenue"): "Daily total revenue (BRL)",
    ("daily_metrics", "total_orders"): "Daily total orders",
    ("daily_metrics", "avg_review_score"): "Daily avg review score",
    ("product_metrics", "total_revenue"): "Product total revenue (BRL)",
    ("product_metrics", "satisfaction_rate"): "Product satisfaction rate",
}

# Dimensions, all on the fact table: column -> business label.
DIMENSIONS = {
    "order_date": "Order date",
    "day_name": "Day of week",
    "order_hour": "Order hour",
    "customer_state": "Customer state",
    "seller_state": "Seller state",
    "category_english": "Product category",
    "order_status": "Order status",
    "payment_type": "Payment type",
    "is_delivered": "Is delivered",
    "has_review": "Has review",
}

# The two relationships: enriched table alias -> columns that identify its row for a fact row.
RELATIONSHIPS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
}

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count,
}


def _table(tables: dict[str, DataFrame], alias: str) -> DataFrame:
    if alias not in TABLES:
        raise KeyError(f"unknown table alias {alias!r}; known: {sorted(TABLES)}")
    return tables[TABLES[alias]]


def semantic_view(tables: dict[str, DataFrame], alias: str) -> DataFrame:
    """The facts and dimensions of one table alias under their business labels."""
    df = _table(tables, alias)
    cols = [F.col(c).alias(label) for (a, c), label in FACTS.items() if a == alias]
    if alias == "fact":
        cols += [F.col(c).alias(label) for c, label in DIMENSIONS.items()]
    if not cols:
        raise KeyError(f"the model labels no columns of {alias!r}")
    return df.select(*cols)


def related_attributes(tables: dict[str, DataFrame], alias: str, columns: list[str],
                       keep: tuple[str, ...] | None = None) -> DataFrame:
    """Fact rows with ``columns`` of a related enriched table, keeping the fact grain.

    The related table is first reduced to one row per relationship key (any
    one value where duplicates disagree), so the left join can neither drop
    nor multiply fact rows. The reduction is an aggregation, combined before
    the shuffle, so a heavily repeated key costs one partial row per task.
    """
    if alias not in RELATIONSHIPS:
        raise KeyError(f"{alias!r} is not related to the fact table")
    keys = RELATIONSHIPS[alias]
    related = _table(tables, alias)
    one_per_key = related.groupBy(*[F.col(k).alias(f"_rel_{k}") for k in keys]).agg(
        *[F.first(c, ignorenulls=True).alias(f"_rel_{c}") for c in columns])
    fact = _table(tables, "fact")
    if keep is not None:
        fact = fact.select(*keep)
    cond = [F.col(k).eqNullSafe(F.col(f"_rel_{k}")) for k in keys]
    out = fact.join(one_per_key, cond, "left")
    # A requested column the fact table also has is taken from the related table.
    own = [c for c in fact.columns if c not in columns]
    return out.select(*own, *[F.col(f"_rel_{c}").alias(c) for c in columns])


def _fact(alias: str, label_or_column: str) -> str:
    for (a, c), label in FACTS.items():
        if a == alias and label_or_column in (c, label):
            return c
    raise KeyError(f"{label_or_column!r} is not a fact of {alias!r}")


def _dimension(df: DataFrame, label_or_column: str) -> str:
    for c, label in DIMENSIONS.items():
        if label_or_column in (c, label) and c in df.columns:
            return c
    raise KeyError(f"{label_or_column!r} is not a dimension of this table")


def slice_metrics(tables: dict[str, DataFrame], alias: str,
                  measures: list[tuple[str, str]], by: list[str],
                  where: Column | None = None, having: Column | None = None,
                  top: int | None = None) -> DataFrame:
    """Aggregate labelled facts of one table by labelled dimensions.

    ``measures`` are ``(aggregate, fact)`` pairs with aggregate one of sum,
    mean, min, max or count; each output column is named
    ``"<aggregate> of <label>"``. Tables are grouped by those
    dimensions of the model that they have. With ``top``, the first measure ranks the groups.
    """
    df = _table(tables, alias)
    if where is not None:
        df = df.where(where)
    group_cols = [F.col(c).alias(DIMENSIONS[c]) for c in (_dimension(df, d) for d in by)]
    aggs = []
    for agg, fact in measures:
        column = _fact(alias, fact)
        label = FACTS[(alias, column)]
        aggs.append(AGGREGATES[agg](F.col(column)).alias(f"{agg} of {label}"))
    out = df.groupBy(*group_cols).agg(*aggs)
    if having is not None:
        out = out.where(having)
    if top is not None:
        out = out.orderBy(F.desc_nulls_last(out.columns[len(by)])).limit(top)
    return out


@dataclass(frozen=True)
class Answer:
    """A catalogue answer and the words it takes.

    A question must hold all words of ``needs`` and no others than those,
    ``knows`` and ``FILLERS``. ``number`` is where the answer takes a number;
    ``default`` stands in for it.
    """
    needs: str
    knows: str
    run: Callable[[dict[str, DataFrame], float | None], DataFrame]
    number: str | None = None
    default: float | None = None


#: Words that ask, but say nothing about what is asked for.
FILLERS = frozenset("what which how show me compare s is are the a an of for by with at least more than have has in to and "
                    "over past last vs where per across our please".split())


def _newest_date(tables: dict[str, DataFrame]):
    return tables["daily_sales_metrics"].agg(F.max("order_date")).first()[0]


def _weekends(tables: dict[str, DataFrame], months: float | None) -> DataFrame:
    """All dates, or the last months counted back from the newest order date."""
    daily = tables["daily_sales_metrics"]
    return questions.weekend_vs_weekday(daily, _newest_date(tables), int(months)) if months else questions.weekend_vs_weekday(daily)


CATALOGUE = (
    Answer("category revenue", "top best highest most total product",
           lambda t, n: reports.top_categories(t["product_performance_metrics"], int(n)), "top #", 10),
    Answer("seller revenue", "top best highest most total satisfaction rate alongside",
           lambda t, n: questions.top_sellers_by_revenue(t["product_performance_metrics"], int(n)), "top #", 10),
    Answer("state revenue", "top best highest most total customer",
           lambda t, n: reports.revenue_by_state(t["daily_sales_metrics"], int(n)), "top #", 10),
    Answer("seller satisfaction", "top best highest rate review",
           lambda t, n: questions.top_sellers_by_satisfaction(t["product_performance_metrics"], int(n)), r"#\+? review", 50),
    Answer("weekend order", "weekday volume month", _weekends, "# month"),
    Answer("category delay", "worst longest highest average delivery product",
           lambda t, n: questions.category_delivery_delays(t["order_fact"])),
    Answer("state delay", "worst longest highest average delivery customer",
           lambda t, n: questions.state_delivery_delays(t["order_fact"])),
    Answer("state freight ratio", "highest price item customer",
           lambda t, n: questions.freight_ratio_by_state(t["order_fact"])),
    Answer("category freight price", "item product percent",
           lambda t, n: questions.categories_over_freight_ratio(t["product_performance_metrics"], n / 100), "# ?(?:%|percent)", 20),
    Answer("payment month revenue", "type trend breakdown",
           lambda t, n: questions.monthly_revenue_by_payment(t["order_fact"])),
    Answer("payment type high value order", "most common",
           lambda t, n: questions.high_value_payment_types(t["order_fact"])),
    Answer("review score state", "average customer", lambda t, n: questions.review_score_by_state(t["order_fact"])),
    Answer("month revenue", "trend total", lambda t, n: reports.monthly_revenue(t["daily_sales_metrics"])),
    Answer("daily revenue", "trend day",
           lambda t, n: questions.daily_revenue_trend(t["daily_sales_metrics"], _newest_date(t), int(n)), "# day", 30),
)


def _words(text: str) -> set[str]:
    """The words of a text in the singular, and its numbers."""
    words = re.findall(r"[a-z]+|\d[\d.,]*", text.lower().replace("monthly", "month"))
    return {re.sub(r"(?<=..)s$", "", re.sub("ies$", "y", w)) for w in words}


def ask(tables: dict[str, DataFrame], question: str) -> DataFrame:
    """Answer a plain-English business question from the question catalogue.

    An answer is given only if it accounts for every word and number of the
    question: numbers (top n, at least n reviews, n percent) become its
    parameters. Any other question raises ``ValueError`` and is not answered by
    something similar.
    """
    for answer in CATALOGUE:
        number, rest = answer.default, question.lower()
        if answer.number and (found := re.search(answer.number.replace("#", r"(\d+(?:\.\d+)?)"), rest)):
            number, rest = float(found.group(1)), rest.replace(found.group(1), " ", 1)
        words, needs = _words(rest), set(answer.needs.split())
        if needs <= words <= needs | set(answer.knows.split()) | FILLERS:
            return answer.run(tables, number)
    raise ValueError(f"no catalogue answer covers all of {question!r}")
