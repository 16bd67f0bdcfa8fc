"""Registry of model architectures by name."""

from collections.abc import Sequence
from functools import partial

from clicktable.features import Feature, validate_choice
from clicktable.models import factorized, interactions, multitask
from clicktable.models.base import Model

ARCHITECTURES = {
    "linear": factorized.Linear,
    "factorization_machine": factorized.FactorizationMachine,
    "hybrid": factorized.DeepFM,
    "wide_deep": partial(factorized.DeepFM, pairwise=False),
    "click": factorized.ClickModel,
    "index_value": factorized.IndexValueDeepFM,
    "bi_pooling": factorized.NeuralFM,
    "input_aware": factorized.InputAwareFM,
    "dual_input_aware": factorized.DualInputAwareFM,
    "region_mixture": factorized.PiecewiseLinear,
    "cross": interactions.CrossNetwork,
    "cross_experts": interactions.CrossNetworkMixture,
    "field_attention": interactions.FieldSelfAttention,
    "cross_attention": interactions.CrossAttention,
    "product": interactions.ProductNetwork,
    "field_aware": interactions.FieldAwareNetwork,
    "log_cross": interactions.LogarithmicNetwork,
    "squeeze_bilinear": interactions.SqueezeExcitationBilinear,
    "convolution": interactions.ConvolutionalNetwork,
    "pair_attention": interactions.AttentionalFM,
    "compressed": interactions.CompressedInteractionNetwork,
    "shared_bottom": multitask.SharedBottom,
    "click_then_convert": multitask.EntireSpaceMultiTask,
    "gated_experts": multitask.MultiGateMixtureOfExperts,
    "layered_experts": multitask.ProgressiveLayeredExtraction,
}


def architecture(name: str, features: Sequence[Feature], **options) -> Model:
    """Build the named architecture for ``features``, passing ``options`` to its constructor."""
    validate_choice("architecture", name, ARCHITECTURES)
    return ARCHITECTURES[name](features, **options)
