"""Extract restaurant-only dumps, with the related activity and its authors, in the original source formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dinemart.operators.activity import clean_tip_business_ids
from dinemart.operators.community import filter_friend_lists
from dinemart.operators.listing import join_restaurants, is_restaurant
from dinemart.session import run_concurrently
from dinemart.sources.dumps import Dumps
from dinemart.sources.scratch import materialize, release


def extract_restaurants(source: Mapping[str, DataFrame], target: Dumps) -> None:
    """Overwrite the five dumps in ``target`` with the restaurant subset. Re-extracting the output changes nothing.

    Tip business ids are truncated to the expected length before joining and writing. Users are limited to
    the authors of the extracted reviews and tips, and their friend lists are filtered to those same users.
    """
    restaurants = materialize(source["business"].filter(is_restaurant()))
    activity = {
        "checkin": source["checkin"],
        "tip": clean_tip_business_ids(source["tip"]),
        "review": source["review"],
    }
    outputs = {name: join_restaurants(df, restaurants) for name, df in activity.items()}
    author_ids = (
        outputs["review"]
        .select("user_id")
        .union(outputs["tip"].select("user_id"))
        .distinct()
    )
    users = materialize(source["users"].join(author_ids, "user_id", "semi"))
    outputs |= {"business": restaurants, "users": filter_friend_lists(users, users)}
    run_concurrently(
        target.spark, lambda name: target.overwrite(name, outputs[name]), outputs
    )
    release(restaurants, users)
