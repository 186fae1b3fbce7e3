"""Model the relationship between discount and quantity sold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null


def discount_response(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category. Product returns and
    discounts above 100% are excluded; statistics that are undefined at zero variance are null.
    """
    quantity = F.col("quantity")
    discount = F.col("discount_pct")
    discount_varies = _has_variation(discount)
    return (
        sales.filter(all_not_null("category") & (quantity > 0) & (discount <= 100))
        .groupBy("category")
        .agg(
            F.count("*").alias("sale_rows"),
            F.when(discount_varies, F.regr_slope(quantity, discount)).alias("slope"),
            F.when(discount_varies, F.regr_intercept(quantity, discount)).alias(
                "intercept"
            ),
            F.when(
                discount_varies & _has_variation(quantity),
                F.regr_r2(quantity, discount),
            ).alias("r_squared"),
        )
    )


def _has_variation(column: Column) -> Column:
    return F.min(column) < F.max(column)
