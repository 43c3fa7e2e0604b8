import os

# The reference implementations multiply tiny matrices, so a BLAS thread pool would only compete with Spark for cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
