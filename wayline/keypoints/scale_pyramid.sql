WITH f AS (SELECT unnest([0.5, 1.0, 1.5, 2.0]) AS factor),
s AS (SELECT image_id, factor, round_even(height * (factor * 368 / height), 0)::INT AS new_h,
        round_even(width * (factor * 368 / height), 0)::INT AS new_w FROM pose_images, f)
SELECT image_id, factor, new_h, new_w, ((8 - new_h % 8) % 8)::INT AS pad_down, ((8 - new_w % 8) % 8)::INT AS pad_right FROM s
