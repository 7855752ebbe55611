"""Readers: the corpus tables, real file trees and packed stores."""
