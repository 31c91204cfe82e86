"""Apply debits to accounts in order, skipping any with insufficient funds."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from railspark.functions.money import BALANCE
from railspark.functions.verdicts import (
    first_failure,
    if_accepted,
    is_accepted,
    is_true,
)
from railspark.plans.checkpoints import pin_and_measure
from railspark.plans.groups import Groups, WindowPass, preceding_min, preceding_sum
from railspark.plans.joins import hint_shuffle_if_large
from railspark.sources.snapshot import Snapshot

# The max/min price ratio bounds how many debits can still be paid after the first rejection. The
# fold collects those debits in an array, so it is only used up to this ratio.
MAX_FOLDED_PRICE_RATIO = 200


def with_opening_balance(debits: DataFrame, shop: Snapshot) -> DataFrame:
    """Add the payer's stored balance as `opening_balance`."""
    balances = shop.user_account.select(
        "user_id", col("user_balance").alias("opening_balance")
    )
    return debits.join(hint_shuffle_if_large(balances), "user_id", "left")


def price_range_aggregates(due: Column) -> dict[str, Column]:
    """Return min/max price aggregates for `with_balance_before`, over rows that may be `due`."""
    price = when(due, col("price"))
    return {"cheapest": F.min(price), "dearest": F.max(price)}


def with_balance_before(
    debits: DataFrame,
    accounts: Groups,
    order: Sequence[str],
    due: Column,
    cheapest: int | None,
    dearest: int | None,
) -> DataFrame:
    """Add `balance_before` to rows with a `price` and an `opening_balance`.

    A row is charged if it is `due` and the balance covers its price. Due prices must be positive.
    This is not a running sum: with a balance of 40, prices 30, 20 and 10 are paid, rejected and
    paid. Non-skewed accounts are folded as a single array each. Hot accounts use a few running
    aggregates distributed across tasks.
    """
    if cheapest is not None and cheapest <= 0:
        raise ValueError("a debit that is due must have a positive price")
    debits = debits.withColumn("balance_before", col("opening_balance"))

    def apply_band_passes(
        df: DataFrame, accumulate: Callable[..., DataFrame]
    ) -> DataFrame:
        passes = _build_balance_band_passes(order, due, cheapest, dearest)
        return accumulate(df, order, *passes).select(debits.columns)

    if dearest is not None and dearest > MAX_FOLDED_PRICE_RATIO * cheapest:
        return apply_band_passes(debits, accounts.accumulate)
    return accounts.apply(
        debits,
        ordinary=lambda df: _fold_debits(df, order, due),
        hot=lambda df: apply_band_passes(df, accounts.accumulate_in_blocks),
    )


def _fold_debits(debits: DataFrame, order: Sequence[str], due: Column) -> DataFrame:
    """Fold each account's debits, recording only the first rejection and the few paid after it."""

    def make_state(
        remaining: Column, rejected_at: Column, paid_later: Column
    ) -> Column:
        fields = {
            "left": remaining.cast(BALANCE),
            "refused": rejected_at,
            "paid_later": paid_later,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def apply_debit(acc: Column, pos: Column) -> Column:
        remaining, rejected_at, paid_later = (
            acc[name] for name in ("left", "refused", "paid_later")
        )
        price = col("_debits")[pos]["_asked"]
        new_paid_later = when(rejected_at.isNull(), paid_later).otherwise(
            concat(paid_later, array(pos))
        )
        return (
            when(
                price <= remaining,
                make_state(remaining - price, rejected_at, new_paid_later),
            )
            .when(
                price > remaining,
                make_state(remaining, coalesce(rejected_at, pos), paid_later),
            )
            .otherwise(acc)
        )

    payload_cols = [name for name in debits.columns if name not in ("user_id", *order)]
    debit = struct(*order, *payload_cols, when(due, col("price")).alias("_asked"))
    opening_balance = col("_debits")[0]["balance_before"]
    initial = make_state(
        opening_balance, lit(None).cast("int"), array().cast("array<int>")
    )
    final_state = aggregate(sequence(lit(0), size("_debits") - 1), initial, apply_debit)
    pos = col("pos")
    is_rejected = (pos >= col("_end.refused")) & ~array_contains("_end.paid_later", pos)
    account_window = Window.partitionBy("user_id").orderBy(pos)
    preceding_rows = account_window.rowsBetween(Window.unboundedPreceding, -1)
    spent = zeroifnull(
        F.sum(when(~is_true(is_rejected), col("_asked"))).over(preceding_rows)
    )
    balance = (col("balance_before") - spent).cast(BALANCE).alias("balance_before")
    return (
        debits.groupBy("user_id")
        .agg(sort_array(collect_list(debit)).alias("_debits"))
        .withColumn("_end", final_state)
        .select("user_id", "_end", posexplode("_debits"))
        .select("user_id", "_end", pos, "col.*")
        .select(
            *(balance if name == "balance_before" else name for name in debits.columns)
        )
    )


def _build_balance_band_passes(
    order: Sequence[str], due: Column, cheapest: int | None, dearest: int | None
) -> list[WindowPass]:
    """Build window passes that settle debits with one running sum per balance band.

    While the balance is between a floor and twice that floor, every price up to the floor is paid,
    and paying a higher price takes the balance below it. The floor starts at the maximum price
    (`dearest`) and halves until it is at most the minimum (`cheapest`), with one running aggregate
    per band. The cost is linear in the number of debits and logarithmic in the price range.
    """
    floors = [] if dearest is None else [dearest]
    while floors and floors[-1] > cheapest:
        floors.append(Decimal(floors[-1]) / 2)
    if not floors:
        return []

    # For each floor, compute the running sum of due prices at or below it, whether paid or not.
    price = col("price")
    amounts = {
        f"asked_{n}": when(due & (price <= floor), price)
        for n, floor in enumerate(floors)
    }
    sums = WindowPass(
        **{name: preceding_sum(value) for name, value in amounts.items()}
    ).then(
        open=lit(True),
        asked_earlier=struct(*(lit(0).alias(name) for name in amounts)),
        asked_after=struct(
            *((col(n) + zeroifnull(v)).alias(n) for n, v in amounts.items())
        ),
    )
    return [
        sums,
        *(
            _settle_to_floor(floor, sum_col, order, due)
            for floor, sum_col in zip(floors, amounts)
        ),
    ]


def _settle_to_floor(
    floor: int | Decimal, sum_col: str, order: Sequence[str], due: Column
) -> WindowPass:
    """Build a pass that settles `open` rows up to the debit that takes the balance below `floor`.

    Open rows share the band's starting balance and running sum offsets (`asked_earlier`). Rows
    after the debit that crosses the floor (`fall`) stay open and inherit both values from it.
    """
    price = col("price")
    balance = col("balance_before")
    crossing = col("fall")
    in_band = col("open") & (balance >= floor)
    available = balance - (col(sum_col) - col("asked_earlier")[sum_col])
    crosses_floor = in_band & due & (price <= available) & (available - price < floor)
    crossing_state = struct(*order, (available - price).alias("left"), "asked_after")
    new_balance = coalesce(crossing["left"], available).cast(BALANCE)
    return WindowPass(fall=preceding_min(when(crosses_floor, crossing_state))).then(
        balance_before=when(in_band, new_balance).otherwise(balance),
        open=when(in_band, crossing.isNotNull()).otherwise(col("open")),
        asked_earlier=coalesce(crossing["asked_after"], "asked_earlier"),
    )


def funds_rules() -> dict[str, Column]:
    """Return payment rejection rules for rows with a `balance_before`, in order of precedence."""
    return {
        "NO_USER": col("opening_balance").isNull(),
        "INSUFFICIENT_FUNDS": col("balance_before") < col("price"),
    }


def balance_after(debits: DataFrame) -> Column:
    """Return the payer's balance after an accepted debit, or null for a rejected one."""
    balance_type = debits.schema["opening_balance"].dataType
    return if_accepted((col("balance_before") - col("price")).cast(balance_type))


def debit_balances(
    charges: DataFrame, shop: Snapshot, order: Sequence[str]
) -> DataFrame:
    """Charge each row's `price` to its `user_id`, unless the row already has a rejection `reason`.

    Failed debits get a `reason`; accepted debits get a `balance_after`.
    """
    charges, price_range = pin_and_measure(
        charges, **price_range_aggregates(is_accepted())
    )
    debits = with_opening_balance(charges, shop)
    return (
        with_balance_before(
            debits, Groups(charges, "user_id"), order, is_accepted(), **price_range
        )
        .withColumn("reason", coalesce("reason", first_failure(**funds_rules())))
        .select(*charges.columns, balance_after(debits).alias("balance_after"))
    )


def debit_accounts(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the account table with accepted sales deducted from each balance."""
    spent = (
        sales.filter(is_accepted())
        .groupBy("user_id")
        .agg(F.sum("ticket_price").alias("spent"))
    )
    balance_type = accounts.schema["user_balance"].dataType
    balance = (col("user_balance") - zeroifnull("spent")).cast(balance_type)
    return (
        accounts.join(spent, "user_id", "left")
        .withColumn("user_balance", balance)
        .select(accounts.columns)
    )
