"""Weight groups that can be regularized separately, shared by all architectures."""

import re

# Name patterns for each group's tensors and embedding columns. The first match wins; biases belong to no group.
WEIGHT_GROUPS = {
    "linear": r"weight|(\w+_)?dense|(map_)?out\d*|lin",
    "embedding": r"((dense|pair|region|learner)_)?vec",
    "cross": r"(k|m|down|mid|up)\d+",
    "attention": r"att\.w\d+|att_out|(query|key|value)\d*",
    "compressed": r"map\d+",
    "network": r"\w+\.w\d+",
}


def get_weight_group(name: str) -> str | None:
    """Return the weight group of a tensor or embedding column, or None if no pattern matches."""
    return next(
        (
            group
            for group, pattern in WEIGHT_GROUPS.items()
            if re.fullmatch(pattern, name)
        ),
        None,
    )
