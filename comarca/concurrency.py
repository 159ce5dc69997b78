"""Running independent Spark actions side by side."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import Context
from functools import partial, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions in threads, so that small stages do not leave the cluster idle.

    All of them are waited for. They inherit the caller's job group, so cancelling it stops them.
    """
    inheriting = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(inheriting) or 1) as pool:
        running = [pool.submit(action) for action in inheriting]
    return [action.result() for action in running]


def once_per_name[T](function: Callable[[str], T]) -> Callable[[str], T]:
    """Cache a function so that it runs once per name, even if several threads ask at once."""
    outcomes: dict[str, Future] = {}
    return lambda name: _run_once(outcomes, name, partial(function, name))


def computed_once(method: Callable) -> property:
    """A cached property that is computed once, even if several threads ask at once."""

    @wraps(method)
    def get(instance: object) -> object:
        outcomes = vars(instance).setdefault("_outcomes", {})
        return _run_once(outcomes, method.__name__, partial(method, instance))

    return property(get)


def _run_once[T](outcomes: dict[str, Future], name: str, action: Callable[[], T]) -> T:
    """The first caller runs the action. The others wait and share its result or its failure."""
    own = Future()
    if outcomes.setdefault(name, own) is own:
        try:
            # The result is kept, so it must not end with the scratch scope of its first caller.
            own.set_result(Context().run(action))
        except BaseException as error:
            own.set_exception(error)
    return outcomes[name].result()
