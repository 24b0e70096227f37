"""Money arithmetic.

Revenue columns are doubles, as the data model declares. Where a figure is
rounded to cents or compared at cents, summing doubles would make the last digit
depend on the order Spark happens to add rows in. Those figures use an exact
decimal sum instead: each price is taken at its shortest decimal form (Spark
casts a double to decimal through that form), and quantities are whole numbers.
A group with a price that has no exact form here, being 10^18 or more or finer than
nine decimals, is summed as doubles, so that no line is left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(27,9)"


def exact_total(quantity: Column, price: Column) -> Column:
    """Aggregate: the sum of quantity * price as a decimal, NULL if a price has no exact form."""
    exact_price = price.try_cast(PRICE_DECIMAL)
    amount = F.when(exact_price.cast("double") == price, quantity.cast("decimal(10,0)") * exact_price)
    return F.when(F.count(amount) == F.count(quantity * price), F.try_sum(amount))


def in_cents(exact: Column, plain: Column) -> Column:
    """An exact total rounded half up to cents, as a double; the plain total where it is NULL."""
    return F.coalesce(F.round(exact, 2).cast("double"), F.round(plain, 2))


def cent_total(quantity: Column, price: Column) -> Column:
    """Aggregate: the sum of quantity * price, rounded half up to cents, as a double."""
    return in_cents(exact_total(quantity, price), F.sum(quantity * price))
