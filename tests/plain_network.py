"""Naive reference implementation of the question network: one question at a time, with explicit padding."""

import math
import re
from collections import defaultdict

import numpy as np

from tests.support import records


def tokenize(
    text: str | None, max_sentences: int = 3, tokens: int = 40
) -> list[list[str]]:
    sentences = [sentence for sentence in re.split(r"\. |\? ", text or "") if sentence][
        :max_sentences
    ]
    normalized = [" ".join(re.split("[ /]+", sentence)) for sentence in sentences]
    cleaned = [
        "".join(c for c in sentence if c in "' " or (c.isascii() and c.isalnum()))
        for sentence in normalized
    ]
    return [sentence.split(" ")[:tokens] for sentence in cleaned]


def read_scorable_questions(data_dir: str) -> list[dict]:
    """Return the questions with a valid label and at least one sentence."""
    return [
        row
        for row in records(data_dir, "questions")
        if row["target"] in (0, 1) and tokenize(row["question_text"])
    ]


def read_vectors(data_dir: str) -> dict[str, np.ndarray]:
    vectors = {}
    for line in sorted(
        records(data_dir, "vector_lines"), key=lambda line: line["line_no"]
    ):
        token, *components = line["line_text"].split(" ")
        try:
            if len(components) == 300 and all(
                x == x.strip() and math.isfinite(float(x)) for x in components
            ):
                vectors[token] = np.array(components, np.float32)
        except ValueError:
            continue
    return vectors


def read_networks(data_dir: str) -> dict[int, "Network"]:
    """Load a network from each complete checkpoint, keyed and ordered by step."""
    tensors_by_step = defaultdict(list)
    vectors = read_vectors(data_dir)
    for row in records(data_dir, "model_weights"):
        tensors_by_step[row["step"]].append(row)
    return {
        step: Network(vectors, rows)
        for step, rows in sorted(tensors_by_step.items())
        if len(rows) == 34
    }


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def roc_auc(targets, scores) -> float:
    targets = np.array(targets)
    scores = np.array(scores)
    pairwise_diffs = scores[targets == 1][:, None] - scores[targets == 0]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def weighted_loss(targets, logits) -> float:
    targets = np.array(targets)
    logits = np.array(logits)
    return float(
        np.where(
            targets == 1, 0.25 * np.log1p(np.exp(-logits)), np.log1p(np.exp(logits))
        ).mean()
    )


def f1(targets, predictions) -> float:
    targets = np.array(targets)
    predictions = np.array(predictions)
    return float(
        2 * (targets * predictions).sum() / max(1, targets.sum() + predictions.sum())
    )


class Network:
    def __init__(
        self,
        vectors: dict[str, np.ndarray],
        tensors: list[dict],
        max_sentences=3,
        tokens=40,
        threshold=0.7,
    ):
        self.vectors = vectors
        self.sentences = max_sentences
        self.tokens = tokens
        self.threshold = threshold
        self.w = {
            row["tensor"]: np.reshape(row["weights"], row["dims"]) for row in tensors
        }

    def words(self, tokens: list[str]) -> np.ndarray:
        return np.array(
            [self.vectors.get(token, np.zeros(300)) for token in tokens], np.float64
        )

    @staticmethod
    def pad(rows, length: int) -> np.ndarray:
        return np.vstack([rows, np.zeros((length - len(rows), len(rows[0])))])

    @staticmethod
    def convolve(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
        windows = [
            x[start : start + len(w)].ravel() for start in range(len(x) - len(w) + 1)
        ]
        return np.maximum(windows @ w.reshape(-1, len(b)) + b, 0).max(0)

    def ngrams(self, tokens: list[str]) -> np.ndarray:
        x = self.pad(self.words(tokens), self.tokens)
        kernel_sizes = [k for k in range(9) if f"conv{k}_w" in self.w]
        return np.concatenate(
            [
                self.convolve(x, self.w[f"conv{k}_w"], self.w[f"conv{k}_b"])
                for k in kernel_sizes
            ]
        )

    def states(self, inputs, cell: str) -> list[np.ndarray]:
        h = np.zeros(len(self.w[f"{cell}_cand_b"]))
        hidden_states = []
        for x in inputs:
            r, u = np.split(
                sigmoid(
                    np.append(x, h) @ self.w[f"{cell}_gate_w"]
                    + self.w[f"{cell}_gate_b"]
                ),
                2,
            )
            c = np.tanh(
                np.append(x, r * h) @ self.w[f"{cell}_cand_w"]
                + self.w[f"{cell}_cand_b"]
            )
            h = u * h + (1 - u) * c
            hidden_states.append(h)
        return hidden_states

    def contexts(self, inputs, level: str) -> np.ndarray:
        return np.hstack(
            [
                self.states(inputs, f"{level}_fw"),
                self.states(inputs[::-1], f"{level}_bw")[::-1],
            ]
        )

    def attention(self, inputs, level: str) -> np.ndarray:
        h = self.pad(
            self.contexts(inputs, level),
            self.tokens if level == "word" else self.sentences,
        )
        scores = (
            np.tanh(h @ self.w[f"{level}_att_w"] + self.w[f"{level}_att_b"])
            @ self.w[f"{level}_att_u"]
        )
        exp_scores = np.where(scores == 0, 0, np.exp(scores))
        return (exp_scores / (exp_scores.sum() or 1))[: len(inputs)]

    def summary(self, inputs, level: str) -> np.ndarray:
        return self.attention(inputs, level) @ self.contexts(inputs, level)

    def sentence_vectors(self, text: str | None) -> list[np.ndarray]:
        return [
            self.summary(self.words(tokens), "word")
            for tokens in tokenize(text, self.sentences, self.tokens)
        ]

    def features(self, text: str | None) -> np.ndarray | None:
        if not tokenize(text):
            return None
        max_pooled = np.max(
            [
                self.ngrams(tokens)
                for tokens in tokenize(text, self.sentences, self.tokens)
            ],
            axis=0,
        )
        return np.append(max_pooled, self.summary(self.sentence_vectors(text), "sent"))

    def logit(self, text: str | None) -> float | None:
        if (x := self.features(text)) is None:
            return None
        for layer in ("dense1", "dense2"):
            x = np.maximum(x @ self.w[f"{layer}_w"] + self.w[f"{layer}_b"], 0)
        return (x @ self.w["out_w"] + self.w["out_b"]).item()

    def outcome(self, text: str | None) -> tuple[float | None, int | None]:
        """Return the predicted probability and class."""
        logit = self.logit(text)
        return (
            (None, None)
            if logit is None
            else (float(sigmoid(logit)), int(logit >= self.threshold))
        )
