"""Numerical routines for the question classification network, which each Spark task runs on its own batches of rows.

The network combines n-gram convolutions (Kim 2014) with hierarchical attention (Yang et al. 2016) over bidirectional
gated recurrent units (Cho et al. 2014), and classifies their features with two dense layers.
"""
