"""Embedding model backed by a pretrained ONNX sentence encoder."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from slopewise.retrieval.embedding import l2_normalize


@dataclass(frozen=True)
class OnnxSentenceModel:
    """Embed text by mean pooling an encoder's token vectors and L2-normalizing the result.

    ``folder`` must contain ``model.onnx`` and ``tokenizer.json`` and be available on every node,
    for example via ``--archives``. Texts longer than ``window`` tokens are encoded in multiple
    windows rather than truncated. Requires the ``onnxruntime`` and ``tokenizers`` packages.
    """

    folder: str
    window: int = 256
    windows_per_call: int = 32

    @cached_property
    def name(self) -> str:
        """Identifier based on the files' content hash, so it is unique and path-independent."""
        digest = hashlib.sha256()
        for file_name in ("model.onnx", "tokenizer.json"):
            with open(os.path.join(self.folder, file_name), "rb") as file:
                digest.update(hashlib.file_digest(file, "sha256").digest())
        return f"onnx-{digest.hexdigest()[:16]}-{self.window}"

    def load(self) -> Callable[[list[str]], np.ndarray]:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.folder, "tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            os.path.join(self.folder, "model.onnx"), options
        )

        def embed(texts: list[str]) -> np.ndarray:
            encoded = enumerate(map(tokenizer.encode, texts))
            windows = [
                (row, window)
                for row, enc in encoded
                for window in (enc, *enc.overflowing)
            ]
            # Batch windows of similar length together to reduce padding.
            windows.sort(key=lambda window: len(window[1]))
            row_indices, encodings = zip(*windows, strict=True)
            offsets = range(0, len(encodings), self.windows_per_call)
            window_sums = np.vstack(
                [
                    _sum_token_vectors(
                        session, encodings[i : i + self.windows_per_call]
                    )
                    for i in offsets
                ]
            )
            text_sums = np.zeros((len(texts), window_sums.shape[1]))
            np.add.at(text_sums, list(row_indices), window_sums)
            return l2_normalize(text_sums)

        return embed


def _sum_token_vectors(session, windows) -> np.ndarray:
    """Run the encoder and sum each window's token vectors, excluding padding tokens."""
    ids = np.zeros((len(windows), max(1, *map(len, windows))), dtype=np.int64)
    mask = np.zeros_like(ids)
    for row, window in enumerate(windows):
        ids[row, : len(window)], mask[row, : len(window)] = window.ids, 1
    tensors = {
        "input_ids": ids,
        "attention_mask": mask,
        "token_type_ids": np.zeros_like(ids),
    }
    inputs = {
        input_spec.name: tensors[input_spec.name] for input_spec in session.get_inputs()
    }
    return np.einsum("wt,wtd->wd", mask, session.run(None, inputs)[0])
