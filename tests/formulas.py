"""Naive per-row, per-pair reference implementations of the stored models, used to validate batch inference."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.sources.tables import table_path
from tests.compare import read_table_rows

join = np.concatenate

_PAIRS = list(combinations(range(len(SPARSE_COLUMNS)), 2))


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def relu(z):
    return np.maximum(z, 0)


def softmax(scores):
    exp_scores = np.exp(np.array(scores) - np.max(scores))
    return exp_scores / exp_scores.sum()


def weighted_sum(weights, vectors):
    return sum(weight * vector for weight, vector in zip(weights, vectors))


class Tensors(dict):
    """A model's tensors by name. Single-row tensors are squeezed to vectors and single-element tensors to scalars."""

    def __init__(self, rows: list[dict]):
        by_name = defaultdict(list)
        for row in sorted(rows, key=lambda row: row["row_no"]):
            by_name[row["tensor"]].append(row["vec"])
        super().__init__(
            {name: np.array(matrix).squeeze() for name, matrix in by_name.items()}
        )

    def network(self, name, x, activation=lambda z, layer: relu(z)):
        layer = 1
        while f"{name}.w{layer}" in self:
            x = activation(
                self[f"{name}.w{layer}"] @ x + self[f"{name}.b{layer}"], layer
            )
            layer += 1
        return x

    def head(self, x):
        return self["out"] @ self.network("deep", x)


def load_tensors(data_dir: str, model: str) -> Tensors:
    paths = [
        table_path(data_dir, table)
        for table in ("layer_weights", "extra_layer_weights")
    ]
    return Tensors(
        [
            row
            for path in paths
            for row in pq.read_table(path, filters=[("model", "=", model)]).to_pylist()
        ]
    )


def load_embeddings_by_code(data_dir: str) -> dict:
    return {
        (row["field"], row["code"]): row
        for row in read_table_rows(data_dir, "field_embeddings")
    }


class ImpressionReference:
    """Scores one encoded impression with a model's tensors. Each model is implemented as a method."""

    def __init__(self, row: dict, embeddings: dict, tensors: Tensors):
        self.t = tensors
        self.found = [
            embeddings.get((field, row[field]), {}) for field in SPARSE_COLUMNS
        ]
        self.d = np.array([row[name] for name in DENSE_COLUMNS])
        self.w = np.array([entry.get("weight", 0.0) for entry in self.found])
        self.v = np.array([entry.get("vec", [0.0] * 4) for entry in self.found])
        self.x = join([*self.v, self.d])

    def p(self, interaction_logit, factors=1.0):
        return float(
            sigmoid(
                self.t["bias"]
                + self.t["dense"] @ self.d
                + np.sum(factors * self.w)
                + interaction_logit
            )
        )

    def checkpoint(self):
        t = self.t
        x = join([self.d, *(entry.get("wide_vec", [0.0] * 16) for entry in self.found)])
        interactions = sum((f @ x) ** 2 - (f * f) @ (x * x) for f in t["factors"])
        return {"p": sigmoid(t["bias"] + t["lin"] @ x + t.head(x) + interactions / 2)}

    def hybrid(self):
        deep = self.t.head(self.x)
        return {
            "p": self.p(deep + sum(a @ b for a, b in combinations(self.v, 2))),
            "p_wide_deep": self.p(deep),
        }

    def gated_pairs(self):
        return {
            "p": self.p(
                sigmoid(self.t.head(self.x))
                * sum(a @ b for a, b in combinations(self.v, 2))
            )
        }

    def bi_pooling(self):
        return {
            "p": self.p(
                self.t.head(
                    join([sum(a * b for a, b in combinations(self.v, 2)), self.d])
                )
            )
        }

    def pair_attention(self):
        products = [a * b for a, b in combinations(self.v, 2)]
        weights = softmax(
            [self.t["att_out"] @ self.t.network("att", q) for q in products]
        )
        term = weighted_sum(weights, [self.t["out"] @ q for q in products])
        return {"pair_term": term, "p": self.p(term)}

    def _reweighted(self, m):
        return {
            "p": self.p(
                sum(
                    m[i] * m[j] * (self.v[i] @ self.v[j])
                    for i, j in combinations(range(26), 2)
                ),
                m,
            )
        }

    def input_aware(self):
        return self._reweighted(
            26 * softmax(self.t["proj"] @ self.t.network("deep", join(self.v)))
        )

    def _attend(self, u, suffix, heads):
        query, key, value, skip = (
            u @ self.t[proj + suffix].T for proj in ("query", "key", "value", "skip")
        )
        attended = [
            join([softmax(key[:, h] @ query[i, h]) @ value[:, h] for h in heads])
            for i in range(26)
        ]
        return relu(attended + skip)

    def dual_input_aware(self):
        u = self._attend(self.v, "", [[0], [1], [2], [3]])
        return self._reweighted(
            self.t["proj"] @ self.t.network("deep", join(self.v))
            + self.t["proj_att"] @ join(u)
        )

    def _beside_deep(self, z):
        return self.p(self.t["out"] @ join([z, self.t.network("deep", self.x)]))

    def field_attention(self):
        u = self.v
        for layer in "123":
            u = self._attend(u, layer, [[0, 1], [2, 3]])
        return {"p": self._beside_deep(join(u))}

    def cross(self):
        t = self.t
        x = vector_cross = matrix_cross = self.x
        for layer in "12":
            vector_cross = (
                x * (t["k" + layer] @ vector_cross) + t["b" + layer] + vector_cross
            )
            matrix_cross = (
                x * (t["m" + layer] @ matrix_cross + t["b" + layer]) + matrix_cross
            )
        return {
            "p_vector": self._beside_deep(vector_cross),
            "p_matrix": self._beside_deep(matrix_cross),
        }

    def cross_experts(self):
        t, z = self.t, self.x
        for layer in "12":
            low_rank = {
                e: np.tanh(t[f"mid{layer}{e}"] @ np.tanh(t[f"down{layer}{e}"] @ z))
                for e in "1234"
            }
            expert_outputs = [
                self.x * (t[f"up{layer}{e}"] @ low_rank[e] + t["b" + layer])
                for e in low_rank
            ]
            z = z + weighted_sum(softmax(t["gate"] @ z), expert_outputs)
        return {"p": self._beside_deep(z)}

    def product(self):
        t, pairs = self.t, list(combinations(self.v, 2))
        inner = [a @ b for a, b in pairs]
        outer = {
            "p_num": t["k_num"] * inner,
            "p_vec": [k @ (a * b) for k, (a, b) in zip(t["k_vec"], pairs)],
            "p_mat": [
                b @ (k.reshape(4, 4) @ a) for k, (a, b) in zip(t["k_mat"], pairs)
            ],
        }
        return {
            name: sigmoid(t["bias"] + t.head(join([*self.v, inner, prod, self.d])))
            for name, prod in outer.items()
        }

    def field_aware(self):
        field_vectors = {}
        for i in range(5):
            vectors = np.reshape(self.found[i].get("pair_vec", [0.0] * 16), (4, 4))
            field_vectors[i] = dict(zip((j for j in range(5) if j != i), vectors))
        products = [
            field_vectors[i][j] * field_vectors[j][i]
            for i, j in combinations(range(5), 2)
        ]
        return {"p": self.p(self.t.head(join([*products, self.d])))}

    def log_cross(self):
        t, outputs = self.t, []
        for k in range(4):
            logs = (
                np.log(np.maximum(abs(self.v[:, k]), 1e-7)) * t["scale1"][k]
                + t["shift1"][k]
            )
            outputs.append(
                np.exp(t["power"] @ logs + t["lift"]) * t["scale2"][k] + t["shift2"][k]
            )
        return {"p": self.p(t.head(join(outputs)))}

    def cross_attention(self):
        t, products = self.t, []
        v = np.array([entry.get("wide_vec", [0.0] * 16) for entry in self.found])
        for block in "12":
            key, query, value = (
                v @ t[proj + block].T for proj in ("key", "query", "value")
            )
            heads = [slice(start, start + 4) for start in range(0, 16, 4)]
            u = [
                relu(
                    join(
                        [
                            softmax(query[i:, h] @ key[i, h] / 2) @ value[i:, h]
                            for h in heads
                        ]
                    )
                )
                for i in range(26)
            ]
            products += [
                kernel @ (u[i] * v[j])
                for kernel, (i, j) in zip(t["kernel" + block], _PAIRS)
            ]
        return {"p": sigmoid(t.head(join([products, *v])))}

    def index_value(self):
        t = self.t
        fields = [*(self.t["dense_vec"] * self.d[:, None]), *self.v]
        z = t.network(
            "deep",
            join(fields),
            lambda z, layer: t[f"scale{layer}"] * z + t[f"shift{layer}"],
        )
        return {"p": self.p(sum(a @ b for a, b in combinations(fields, 2)) + z.sum())}

    def bilinear_variants(self):
        variants = {
            "p_per_field": [self.t["per_field"][i] for i, _ in _PAIRS],
            "p_shared": [self.t["shared"]] * 325,
        }
        return {
            column: self.squeeze_bilinear(matrices)["p"]
            for column, matrices in variants.items()
        }

    def squeeze_bilinear(self, matrices=None):
        t = self.t
        gated = (
            relu(t["excite"] @ relu(t["squeeze"] @ self.v.mean(1)))[:, None] * self.v
        )
        products = [
            (k.reshape(4, 4) @ a) * b
            for vectors in (gated, self.v)
            for k, (a, b) in zip(matrices or t["bilinear"], combinations(vectors, 2))
        ]
        return {"p": self.p(t.head(join([*products, self.d])))}

    def compressed(self):
        t, pooled = self.t, 0
        for u in self.v.T:
            hidden1 = relu(t["map1"] @ np.outer(u, u).ravel() + t["lift1"])
            hidden2 = relu(t["map2"] @ np.outer(hidden1[:128], u).ravel() + t["lift2"])
            pooled = pooled + join([hidden1[128:], hidden2])
        return {"p": self.p(t["map_out"] @ pooled + t.head(self.x))}

    def convolution(self):
        by_dimension = []
        for u in self.v.T:
            channels = [u]
            for layer, width, top_k in ((1, 6, 13), (2, 5, 3)):
                padded = [np.pad(channel, (2, width - 3)) for channel in channels]
                windows = np.array(
                    [
                        join([p[i : i + width] for p in padded])
                        for i in range(len(channels[0]))
                    ]
                )
                feature_maps = np.tanh(
                    windows @ self.t[f"conv{layer}"].T + self.t[f"lift{layer}"]
                )
                channels = [
                    sorted(column, reverse=True)[:top_k] for column in feature_maps.T
                ]
            by_dimension.append(channels)
        z = [
            by_dimension[k][f][rank]
            for f in range(4)
            for rank in range(3)
            for k in range(4)
        ]
        return {"p": self.p(self.t.head(z))}


class SampleReference:
    """Scores one sequence sample with a model's tensors. Each model is implemented as a method."""

    def __init__(self, row: dict, users: dict, items: dict, tensors: Tensors):
        def get_embedding(table, key):
            return np.array(table.get(key, [0.0] * 4))

        self.t, self.c = tensors, row["context"]
        self.u = get_embedding(users, row["user_id"])
        self.q = get_embedding(items, row["item_id"])
        self.x = join([self.u, self.q, self.c])
        self.history = [
            get_embedding(items, item) for item in row["hist_item"][: row["seq_length"]]
        ]
        self.negatives = [get_embedding(items, item) for item in row["neg_hist_item"]]

    def _relevance(self, k, **activation):
        hidden = self.t.network(
            "att", join([self.q, k, self.q - k, self.q * k]), **activation
        )
        return self.t["att_out"] @ hidden + self.t["att_bias"]

    def history_attention(self):
        t = self.t

        def dice(z, layer):
            gate = sigmoid(t[f"scale{layer}"] * z + t[f"shift{layer}"])
            return z * (gate + t[f"alpha{layer}"] * (1 - gate))

        h = sum(
            (self._relevance(k, activation=dice) * k for k in self.history), np.zeros(4)
        )
        return {"p": sigmoid(t["bias"] + t.head(join([self.u, self.q, h, self.c])))}

    def _states(self, gru_name, inputs, update_gate=lambda step, z: 1 - z):
        t, h, states = self.t, np.zeros(4), []
        for step, x in enumerate(inputs):
            a = np.split(t[f"{gru_name}.wi"] @ x + t[f"{gru_name}.bi"], 3)
            b = np.split(t[f"{gru_name}.wh"] @ h + t[f"{gru_name}.bh"], 3)
            update = update_gate(step, sigmoid(a[1] + b[1]))
            h = update * np.tanh(a[2] + sigmoid(a[0] + b[0]) * b[2]) + (1 - update) * h
            states.append(h)
        return states

    def evolutions(self):
        interests = dict.fromkeys(
            ("plain", "scaled_input", "attention_gate", "scaled_gate"), np.zeros(4)
        )
        if self.history:
            states1 = self._states("gru1", self.history)
            states2 = self._states("gru2", states1)
            weights = softmax([self._relevance(s) for s in states1])
            interests["plain"] = weighted_sum(
                softmax([self._relevance(s) for s in states2]), states2
            )
            interests["scaled_input"] = self._states(
                "gru2", weights[:, None] * states1
            )[-1]
            interests["attention_gate"] = self._states(
                "gru2", states1, lambda step, z: weights[step]
            )[-1]
            interests["scaled_gate"] = self._states(
                "gru2", states1, lambda step, z: weights[step] * z
            )[-1]
        return {
            f"p_{name}": sigmoid(self.t["bias"] + self.t.head(join([h, self.x])))
            for name, h in interests.items()
        }

    def interest_evolution(self):
        return {"p": self.evolutions()["p_plain"]}

    def auxiliary(self):
        def predict_click(h, item):
            return self.t.network("aux", join([h, item]), lambda z, layer: sigmoid(z))

        terms = []
        for h, positive, negative in zip(
            self._states("gru1", self.history), self.history[1:], self.negatives[1:]
        ):
            terms += [
                -np.log(predict_click(h, positive)),
                -np.log(1 - predict_click(h, negative)),
            ]
        return {"n_terms": len(terms), "loss": np.mean(terms)} if terms else None

    def _towers(self, inputs):
        t = self.t
        return {
            name: sigmoid(
                t[f"bias{task}"] + t[f"out{task}"] @ t.network(f"tower{task}", z)
            )
            for name, task, z in zip(("p_ctr", "p_ctcvr"), "12", inputs)
        }

    def shared_bottom(self):
        return self._towers([self.t.network("bottom", self.x)] * 2)

    def click_then_convert(self):
        t = self.t
        p_ctr, p_cvr = (
            sigmoid(t["bias"] + t["out" + task] @ t.network("tower" + task, self.x))
            for task in "12"
        )
        return {"p_ctr": p_ctr, "p_cvr": p_cvr, "p_ctcvr": p_ctr * p_cvr}

    def _gated(self, suffix, x, experts):
        return weighted_sum(
            softmax(self.t["mix" + suffix] @ self.t.network("gate" + suffix, x)),
            experts,
        )

    def gated_experts(self):
        experts = [self.t.network("expert" + expert_id, self.x) for expert_id in "123"]
        return self._towers([self._gated(task, self.x, experts) for task in "12"])

    def layered_experts(self):
        inputs = [self.x] * 3
        for level in "12":
            task1, task2, shared = (
                self.t.network(f"expert{level}{branch}", z)
                for branch, z in zip("123", inputs)
            )
            groups = ([task1, shared], [task2, shared], [task1, task2, shared])
            inputs = [
                self._gated(level + branch, z, experts)
                for branch, z, experts in zip("123", inputs, groups)
            ]
        return self._towers(inputs)
