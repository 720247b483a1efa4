"""Train the default PII model on synthetic sentences and save it in the package."""

from vitrina.llm.pii.detection import DEFAULT_MODEL_FILE
from vitrina.llm.pii.examples import generate_synthetic_examples
from vitrina.llm.pii.training import fit

N_SENTENCES = 16_000

if __name__ == "__main__":
    DEFAULT_MODEL_FILE.write_bytes(
        fit(generate_synthetic_examples(N_SENTENCES), epochs=3).to_bytes()
    )
