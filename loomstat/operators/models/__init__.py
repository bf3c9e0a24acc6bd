"""Model fitting.

Trees, forests and topic models use MLlib. Regressions, k-means, PCA and the perceptron are fitted from partial sums
that tasks compute with NumPy, so many hyperparameter settings share each pass over the data and results do not depend
on the partitioning. Only model parameters are sent over the network.
"""
