"""Looking up a job function by its name across the job modules."""

from wqflow.plans import ingest, load_model, matrices, model_output, preparation, release, report, storage, trends

MODULES = (preparation, ingest, matrices, trends, model_output, report, release, storage, load_model)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
