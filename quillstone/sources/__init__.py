"""Readers and writers: landing JSON, CSV snapshot trees and lakehouse tables."""
