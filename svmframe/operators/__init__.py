"""DataFrame operators: splitting, scaling, sampling, profiling, neighbours, metrics, perceptron."""
