"""Setup helpers shared by several queries."""

from offerlab.operators.candidates import candidate_items
from offerlab.operators.recommender import Recommender
from offerlab.runtime import new_scratch_path
from offerlab.sources.offer_store import OfferStore
from offerlab.sources.store import Store
from offerlab.sources.warehouse import Warehouse


def create_scratch_store(warehouse: Warehouse, label: str) -> Store:
    """Create an empty store under the shared directory."""
    return Store(warehouse.spark, new_scratch_path(warehouse.spark, label))


def copy_offer_store(warehouse: Warehouse) -> OfferStore:
    """Create a writable offer store initialized with the warehouse's stored offers."""
    store = OfferStore(warehouse.spark, new_scratch_path(warehouse.spark, "offers"))
    store.append(warehouse.stored_offers)
    return store


def load_serving_recommender(warehouse: Warehouse) -> Recommender:
    """Build a recommender from the stored serving-rank model, with candidate items from the purchase history."""
    return Recommender(warehouse.model(), candidate_items(warehouse.transactions))
