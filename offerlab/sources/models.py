"""Factor model persistence. User vectors, item vectors and rank are updated in a single commit."""

from offerlab.operators.model import FactorModel
from offerlab.sources.store import Commit, Store, Table

USER_VECTORS = Table("user_vectors", "user_id bigint, features array<double>")
ITEM_VECTORS = Table("item_vectors", "item_id bigint, features array<double>")


def save_model(commit: Commit, model: FactorModel) -> None:
    """Overwrite the store's model."""
    commit.overwrite(USER_VECTORS, model.users)
    commit.overwrite(ITEM_VECTORS, model.items)
    commit.notes["model_rank"] = model.rank


def load_model(store: Store) -> FactorModel:
    """Load the most recently saved model from the store."""
    if "model_rank" not in store.notes:
        raise FileNotFoundError(f"No model has been saved to {store.path}")
    return FactorModel(
        store.notes["model_rank"], store.read(USER_VECTORS), store.read(ITEM_VECTORS)
    )
