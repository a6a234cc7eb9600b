"""Simulate a streaming query crash by modifying its checkpoint."""

from pathlib import Path


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete each query's latest commit so it replays that batch, as if it had crashed just after writing it."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
