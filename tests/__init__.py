import os

# Keep NumPy single-threaded so it does not compete with Spark for CPU cores.
os.environ.setdefault("OMP_NUM_THREADS", "1")
