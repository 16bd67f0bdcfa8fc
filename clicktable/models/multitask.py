"""Multi-task models that predict several labels per row. Task ``t`` produces the output column ``p_t``."""

from collections.abc import Sequence
from dataclasses import dataclass

from clicktable.features import validate_choice
from clicktable.models.base import Model, Task
from clicktable.models.layers import Layers, mix
from clicktable.models.tensor import Tensor, stack

FUNNEL_TASKS = (Task("ctr"), Task("ctcvr"))


@dataclass(kw_only=True)
class EntireSpaceMultiTask(Model):
    """ESMM: predicts CTR and post-click CVR, and is trained on CTR and their product, CTCVR."""

    tasks: Sequence[Task] = FUNNEL_TASKS
    has_linear_term = False

    def validate(self):
        if [task.kind for task in self.tasks] != ["binary", "binary"]:
            raise ValueError("this model needs exactly two binary tasks")

    def forward(self, layers, batch):
        x = batch.flat(self.features)
        ctr, cvr = (
            (
                layers.dot(f"out{i}", self.deep(layers, x, f"tower{i}"))
                + layers.vector("bias")
            ).sigmoid()
            for i in (1, 2)
        )
        return {self.outputs[0]: ctr, "p_cvr": cvr, self.outputs[1]: ctr * cvr}


@dataclass(kw_only=True)
class SharedBottom(Model):
    """A shared bottom network that feeds one tower per task."""

    tasks: Sequence[Task] = FUNNEL_TASKS
    tower_hidden: Sequence[int] = (64,)
    has_linear_term = False

    def validate(self):
        if len(self.tasks) < 2:
            raise ValueError("a multi-task model needs at least two tasks")
        for task in self.tasks:
            validate_choice("task", task.kind, ("binary", "regression"))

    def tower_inputs(self, layers: Layers, x: Tensor) -> list[Tensor]:
        return [self.deep(layers, x, "bottom")] * len(self.tasks)

    def forward(self, layers, batch):
        inputs = self.tower_inputs(layers, batch.flat(self.features))
        outputs = {}
        for i, (task, name, tower_input) in enumerate(
            zip(self.tasks, self.outputs, inputs), 1
        ):
            tower_output = self.deep(
                layers, tower_input, f"tower{i}", self.tower_hidden
            )
            outputs[name] = task.predict(
                layers.dot(f"out{i}", tower_output) + layers.vector(f"bias{i}")
            )
        return outputs


@dataclass(kw_only=True)
class _GatedModel(SharedBottom):
    gate_hidden: Sequence[int] = (64,)

    def blend(
        self, layers: Layers, suffix: str, x: Tensor, expert_outputs: Sequence[Tensor]
    ) -> Tensor:
        """Return the sum of the expert outputs, weighted by a softmax gate over ``x``."""
        gate = self.deep(layers, x, f"gate{suffix}", self.gate_hidden)
        return mix(
            layers.project(f"mix{suffix}", gate, len(expert_outputs)).softmax(),
            stack(expert_outputs),
        )


@dataclass(kw_only=True)
class MultiGateMixtureOfExperts(_GatedModel):
    """MMoE: shared expert networks combined by a separate gate for each task."""

    experts: int = 3

    def validate(self):
        super().validate()
        if self.experts < 2:
            raise ValueError("a gate needs at least two experts")

    def tower_inputs(self, layers, x):
        expert_outputs = [
            self.deep(layers, x, f"expert{i}") for i in range(1, self.experts + 1)
        ]
        return [
            self.blend(layers, str(i), x, expert_outputs)
            for i in range(1, len(self.tasks) + 1)
        ]


@dataclass(kw_only=True)
class ProgressiveLayeredExtraction(_GatedModel):
    """PLE: stacked levels where each task gates its own and the shared experts, and a shared branch gates all."""

    levels: int = 2
    own_experts: int = 1
    shared_experts: int = 1

    def _proposals(
        self, layers: Layers, suffix: str, x: Tensor, count: int
    ) -> list[Tensor]:
        names = (
            [f"expert{suffix}"]
            if count == 1
            else [f"expert{suffix}_{n}" for n in range(1, count + 1)]
        )
        return [self.deep(layers, x, name) for name in names]

    def tower_inputs(self, layers, x):
        expert_counts = [self.own_experts] * len(self.tasks) + [self.shared_experts]
        branches = [x] * len(expert_counts)
        for level in range(1, self.levels + 1):
            suffixes = [f"{level}{i}" for i in range(1, len(expert_counts) + 1)]
            *task_specific, shared = (
                self._proposals(layers, *args)
                for args in zip(suffixes, branches, expert_counts)
            )
            experts_per_gate = [outputs + shared for outputs in task_specific]
            if level < self.levels:
                experts_per_gate.append(
                    [
                        output
                        for outputs in (*task_specific, shared)
                        for output in outputs
                    ]
                )
            branches = [
                self.blend(layers, *args)
                for args in zip(suffixes, branches, experts_per_gate)
            ]
        return branches
