"""Row-wise math expressions. All are ANSI-safe: no input value can fail a job."""

import math
import operator
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    asin,
    atan,
    coalesce,
    cos,
    exp,
    floor,
    lit,
    ln,
    nanvl,
    radians,
    sin,
    sqrt,
    tan,
    try_divide,
    when,
)

from gustline.registry import Registry

# Functions that take one column and keyword parameters.
MATH_OPERATIONS: Registry[Callable[..., Column]] = Registry(
    "math operation", {"abs": F.abs, "sqrt": sqrt}
)

# Row-wise functions that take multiple columns.
COMBINERS: Registry[Callable[..., Column]] = Registry("combiner")

# Maps each angle representation accepted by the trigonometric operations to its conversion to radians.
ANGLE_CONVERTERS: Registry[Callable[[Column], Column]] = Registry(
    "kind of angle",
    {
        "degrees": radians,
        "radians": lambda angle: angle,
        "sine": asin,
        "cosine": acos,
        "tangent": atan,
    },
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for finite x and NaN otherwise, so the input expression is evaluated only once.
    return nanvl(value % math.inf, lit(None))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [low, high]. Null values stay null, and null bounds are ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)


@MATH_OPERATIONS.register("power")
def power(value: Column, exponent: float, add: float = 0.0) -> Column:
    """Return (value + add) raised to `exponent`."""
    return F.pow(value + add, float(exponent))


@MATH_OPERATIONS.register("log")
def logarithm(value: Column, add: float = 0.0) -> Column:
    """Return the natural logarithm of value + add."""
    return ln(value + add)


@MATH_OPERATIONS.register("exp")
def exponential(value: Column, of: str | None = None, **parameters: object) -> Column:
    """Return exp(value), first applying the operation named by `of` with `parameters`, if given."""
    return exp(value if of is None else MATH_OPERATIONS[of](value, **parameters))


@MATH_OPERATIONS.register("sigmoid")
def sigmoid(value: Column, add: float = 0.0) -> Column:
    """Return the logistic function of value + add."""
    return 1 / (1 + exp(-(value + add)))


def apply_trig_function(
    function: Callable[[Column], Column],
    value: Column,
    add: float = 0.0,
    given: str = "degrees",
) -> Column:
    """Apply a trigonometric function to an angle offset by `add` degrees. `given` names the input representation."""
    angle = ANGLE_CONVERTERS[given](value)
    return function(angle + math.radians(add) if add else angle)


sine = MATH_OPERATIONS.register("sin")(partial(apply_trig_function, sin))
cosine = MATH_OPERATIONS.register("cos")(partial(apply_trig_function, cos))
tangent = MATH_OPERATIONS.register("tan")(partial(apply_trig_function, tan))


@COMBINERS.register("product")
def product(*values: Column) -> Column:
    """Multiply the columns; null if any is null."""
    return reduce(operator.mul, values)


@COMBINERS.register("sum")
def total(*values: Column) -> Column:
    """Sum the columns; null if any is null. Pairwise summation keeps the expression tree shallow."""
    if len(values) <= 1:
        return values[0] if values else lit(0.0)
    middle = (len(values) + 1) // 2
    return total(*values[:middle]) + total(*values[middle:])


@COMBINERS.register("cp_exp")
def power_coefficient(speed: Column, angle: Column) -> Column:
    """Model the shape of a turbine's power coefficient: (speed - angle^2) * exp(-1 / (1/speed + 1/(1 + angle^3))).

    Division by zero is treated as infinity.
    """
    one = lit(1.0)
    inverse = try_divide(one, speed) + try_divide(one, 1 + angle * angle * angle)
    damping = when(inverse == 0, 0.0).otherwise(
        coalesce(exp(try_divide(-one, inverse)), one)
    )
    return (speed - angle * angle) * damping


def compass_sector(degrees: Column, num_sectors: int) -> Column:
    """Return a direction's sector index, counting clockwise from sector 0, which is centred on north.

    Boundary values belong to the preceding sector. Nulls and values outside 0..360 map to sector 0.
    """
    width = 360 / num_sectors
    lower_sector = floor(degrees / width)
    sector = lower_sector + (degrees > (lower_sector + 0.5) * width).cast("int")
    return (
        when((degrees > 0.5 * width) & (degrees <= (num_sectors - 0.5) * width), sector)
        .otherwise(0)
        .cast("int")
    )
