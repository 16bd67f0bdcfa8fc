"""Column expressions for padded id arrays, vectors and arrays of vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktable.features import ListFeature


def zeros(size: int) -> Column:
    return F.expr(f"array_repeat(0D, {size})")


def pad(values: Column, width: int) -> Column:
    """Truncate an array to ``width`` elements or right-pad it with zeros. A null array is treated as empty."""
    padding = F.expr(f"array_repeat(0Y, {width})")
    return F.slice(F.concat(F.coalesce(values, padding), padding), 1, width)


def length_mask(length: Column, width: int) -> Column:
    """Return a boolean mask of size ``width`` whose first ``length`` elements are true."""
    return F.transform(
        F.expr(f"sequence(1, {width})"),
        lambda position: position <= F.zeroifnull(length),
    )


def valid_ids(feature: ListFeature) -> Column:
    """Return a list feature's ids in order, sliced by its length column if it has one, otherwise without zeros."""
    ids = pad(F.col(feature.name), feature.width)
    if feature.length_name is None:
        return F.filter(ids, lambda x: x != 0)
    return F.slice(
        ids,
        1,
        F.least(F.greatest(F.col(feature.length_name), F.lit(0)), F.lit(feature.width)),
    )


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def softmax(scores: Column) -> Column:
    """Compute softmax, using log-sum-exp to avoid overflow on large scores."""

    def log_add_exp(acc: Column, score: Column) -> Column:
        return F.greatest(acc, score) + F.log1p(F.exp(-F.abs(acc - score)))

    def normalize(log_sum_exp: Column) -> Column:
        return F.transform(scores, lambda score: F.exp(score - log_sum_exp))

    return F.aggregate(scores, F.lit(float("-inf")), log_add_exp, normalize)


def select_dimension(vectors: Column, index: int | Column) -> Column:
    """Select the element at a 0-based index from each vector in an array."""
    return F.transform(vectors, lambda vector: vector[index])


def weighted_sum(vectors: Column, weights: Column, dim: int) -> Column:
    """Return the weighted sum of the vectors, or a zero vector for an empty array."""
    return F.transform(
        F.expr(f"sequence(0, {dim - 1})"),
        lambda index: dot(select_dimension(vectors, index), weights),
    )


def largest(values: Column, k: int) -> Column:
    """Return the top ``k`` values in descending order."""
    return F.slice(F.sort_array(values, asc=False), 1, k)
