-- stream_loan_tape: once every record has arrived, the streamed tape equals the batch tape.
SELECT * FROM tape
