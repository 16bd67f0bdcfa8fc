"""Feature declarations: which columns a model reads, and how."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import isqrt

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS

DEFAULT_DIM = 4
POOLING_MODES = ("sum", "mean", "max")
TASK_KINDS = ("binary", "multiclass", "regression")


@dataclass(frozen=True)
class DenseFeature:
    """A numeric column, or an array column of ``width`` numbers."""

    name: str
    width: int = 1


@dataclass(frozen=True)
class EmbeddedFeature:
    """A column of ids that index the embedding table ``table``, which defaults to the feature name.

    Features with the same table share embeddings. ``dim=None`` derives the embedding dimension from
    ``vocab_size``. Tables store only observed ids, so ``vocab_size`` does not preallocate memory.
    """

    name: str
    vocab_size: int | None = None
    dim: int | None = DEFAULT_DIM
    table: str | None = None
    group: str = "default"

    def __post_init__(self):
        if self.table is None:
            object.__setattr__(self, "table", self.name)
        if self.dim is None:
            inferred_dim = (
                6 * isqrt(isqrt(self.vocab_size)) if self.vocab_size else DEFAULT_DIM
            )
            object.__setattr__(self, "dim", inferred_dim)


@dataclass(frozen=True)
class SparseFeature(EmbeddedFeature):
    """A categorical feature with one id per row."""

    width = 1


@dataclass(frozen=True)
class ListFeature(EmbeddedFeature):
    """A variable-length feature with up to ``width`` ids per row, pooled into one vector.

    If ``length_name`` is set, that column gives the number of valid leading ids. Otherwise zeros are padding.
    """

    width: int = 1
    pooling: str = "mean"
    length_name: str | None = None

    def __post_init__(self):
        super().__post_init__()
        validate_choice("pooling mode", self.pooling, POOLING_MODES)


Feature = DenseFeature | SparseFeature | ListFeature


def validate_choice(setting_name: str, value: object, choices: Iterable) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {setting_name} {value!r}; choose from {', '.join(map(str, choices))}"
        )


def filter_by_type(features: Iterable[Feature], feature_type: type) -> list:
    """Return the features of the given type, preserving order."""
    return [feature for feature in features if isinstance(feature, feature_type)]


def deduplicate_features(features: Iterable[Feature]) -> list[Feature]:
    """Deduplicate features by name, keeping the first occurrence and preserving order."""
    by_name: dict[str, Feature] = {}
    for feature in features:
        by_name.setdefault(feature.name, feature)
    return list(by_name.values())


def require_columns(features: Iterable[Feature], columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` naming the feature if one of its input columns is missing."""
    for feature in features:
        for column in (feature.name, getattr(feature, "length_name", None)):
            if column is not None and column not in columns:
                raise ValueError(
                    f"feature {feature.name!r} needs the column {column!r}, which is missing"
                )


def build_display_ad_features(
    dim: int = DEFAULT_DIM, vocab_sizes: dict[str, int] | None = None
) -> list[Feature]:
    """Build the 26 sparse and 13 dense features of the display-ad log."""
    sparse_features = [
        SparseFeature(name, (vocab_sizes or {}).get(name), dim)
        for name in SPARSE_COLUMNS
    ]
    return sparse_features + [DenseFeature(name) for name in DENSE_COLUMNS]


# Features of a sequence sample. The candidate item and all item lists share one embedding table.
USER = SparseFeature("user_id")
ITEM = SparseFeature("item_id")
CONTEXT = DenseFeature("context", width=3)
HISTORY = ListFeature("hist_item", table="item_id", width=20, length_name="seq_length")
NEGATIVES = ListFeature(
    "neg_hist_item", table="item_id", width=20, length_name="seq_length"
)
CART = ListFeature("cart_item", table="item_id", width=6)
