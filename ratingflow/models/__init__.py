"""Prediction models: gradient-boosted trees and latent factor models."""
